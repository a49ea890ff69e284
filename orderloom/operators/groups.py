"""Rank and compare the rows of an aggregated result.

``top_k`` scales to any number of groups. The window expressions run in a single partition, so use
them only for low-cardinality groups such as months, countries and product lines. For groups that
grow with the data, such as customers, see ``orderloom.operators.running``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import percentage


def ranking_order(measure: str, keys: Sequence[str] = ()) -> list[Column]:
    """Return the sort order: measure descending (nulls first), then keys ascending (nulls last)."""
    return [F.desc_nulls_first(measure), *map(F.asc_nulls_last, keys)]


def top_k(groups: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` groups by ``ranking_order``; each task emits only its local top ``k``."""
    return groups.orderBy(*ranking_order(measure, keys)).limit(k)


def share_of_total(measure: str) -> Column:
    """Return a group's measure as a percentage of the total across all groups."""
    return percentage(measure, F.sum(measure).over(Window.partitionBy()))


def previous_value(measure: str, order_by: str) -> Column:
    """Return the previous group's measure, regardless of gaps in ``order_by``."""
    return F.lag(measure).over(Window.orderBy(F.asc_nulls_last(order_by)))


def rank_by(measure: str) -> Column:
    """Return the 1-based rank by ``ranking_order``; ties share a rank and leave a gap."""
    return F.rank().over(Window.orderBy(*ranking_order(measure))).cast("bigint")
