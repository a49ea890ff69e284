"""One row per key, chosen by input order.

These are aggregates rather than windows: each task sends at most one row per key to the shuffle,
so a key that is repeated without end costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup, prefilter_by_bitmap


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """The row of each key that comes first by the ``order_by`` columns."""
    return _deduplicate(rows, keys, order_by, F.min_by)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """The row of each key that comes last by the ``order_by`` columns."""
    return _deduplicate(rows, keys, order_by, F.max_by)


def find_duplicates(
    rows: DataFrame, keys: Sequence[str], order_by: str, first: str
) -> DataFrame:
    """The rows that ``keep_first`` drops; the column ``first`` has the kept row's ``order_by``."""
    # Both joins need the same rows and figures of this aggregate, so they share its shuffle.
    repeated = (
        rows.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
        .groupBy(*keys)
        .agg(F.min(order_by).alias(first), F.max(order_by).alias("last_copy"))
        .filter(F.col(first) < F.col("last_copy"))
        .drop("last_copy")
    )
    candidates = prefilter_by_bitmap(rows, repeated, keys, "left_semi")
    return lookup(candidates, repeated, keys).filter(F.col(order_by) > F.col(first))


def _deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    choose: Callable[[Column, Column], Column],
) -> DataFrame:
    columns = rows.columns
    place = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    others = F.struct(*(name for name in columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(choose(others, place).alias("kept"))
        .select(*(name if name in keys else f"kept.{name}" for name in columns))
    )
