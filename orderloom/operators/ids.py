"""Surrogate key generation without a full sort or a global row number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import broadcast_if_small
from orderloom.operators.measures import ColumnStats
from orderloom.operators.running import with_running_totals

# Sequence values that differ only in this many low-order bits share a bucket.
ID_BUCKET_BITS = 24


def with_surrogate_ids(
    df: DataFrame,
    source_df: DataFrame,
    sequence_col: str,
    stats: ColumnStats,
    after: int,
) -> DataFrame:
    """Add an ``id`` greater than ``after`` that strictly increases with ``sequence_col``.

    ``sequence_col`` must be a unique integer column, ``df`` a subset of ``source_df``, and
    ``stats`` the column's statistics in ``source_df``. Source values are bucketed, and each bucket
    is offset to start right after the previous one. Ids may have gaps, but widely spread values
    consume few ids, an outlier does not affect earlier ids, and task retries are deterministic.
    """
    value = F.col(sequence_col).cast("bigint")
    low, high = stats.low or 0, stats.high or 0
    max_buckets = min(
        (high >> ID_BUCKET_BITS) - (low >> ID_BUCKET_BITS) + 1, stats.rows
    )
    if max_buckets <= 1:
        # With a single bucket the offset is already known, so skip the aggregation and join.
        return df.withColumn("id", value - low + (after + 1))
    bucket = F.shiftright(value, ID_BUCKET_BITS)
    buckets = source_df.groupBy(bucket.alias("stretch")).agg(
        F.max(value).alias("last_value"),
        (F.max(value) - F.min(value) + 1).alias("width"),
    )
    offsets = with_running_totals(buckets, ["stretch"], {"last_place": "width"}).drop(
        "width"
    )
    return (
        df.join(broadcast_if_small(offsets, max_buckets), bucket == F.col("stretch"))
        .withColumn("id", value - F.col("last_value") + F.col("last_place") + after)
        .drop(*offsets.columns)
    )
