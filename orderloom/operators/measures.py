"""Table-level statistics, each computed in a single job."""

from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ColumnStats(NamedTuple):
    """A table's row count and a column's min and max (None if it has no non-null values)."""

    rows: int
    low: Any
    high: Any


def extent_of(column: str) -> Column:
    """Build an aggregate expression for a column's ``ColumnStats`` fields."""
    return F.expr(f"struct(count(*), min({column}), max({column}))")


def compute_column_stats(df: DataFrame, *columns: str) -> list[ColumnStats]:
    """Compute the row count, min and max for each of the given columns."""
    return [
        ColumnStats(*stats) for stats in df.select(*map(extent_of, columns)).first()
    ]


def count_rows(**tables: DataFrame) -> dict[str, int]:
    """Return the row count of each table, keyed by argument name."""
    tagged = (
        df.select(F.lit(index).alias("table"))
        for index, df in enumerate(tables.values())
    )
    counts = (
        F.count_if(F.col("table") == index).alias(name)
        for index, name in enumerate(tables)
    )
    return reduce(DataFrame.union, tagged).agg(*counts).first().asDict()


def to_literal_columns(**counts: int) -> list[Column]:
    """Convert precomputed counts to literal columns for a result row."""
    return [F.lit(count).cast("bigint").alias(name) for name, count in counts.items()]
