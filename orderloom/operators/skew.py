"""Helpers for handling data skew and increasing parallelism on small inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import broadcast_if_small
from orderloom.session import materialize

# Maximum rows per group to process with a plain window.
LARGE_GROUP_THRESHOLD = 20_000
# Above this many rows per core, file splits already provide enough parallelism.
SMALL_INPUT_ROWS_PER_CORE = 500_000
# Minimum rows needed to justify the overhead of a separate task.
FEWEST_ROWS_PER_TASK = 10_000


def split_large_groups(
    rows: DataFrame, keys: Sequence[str], limit: int = LARGE_GROUP_THRESHOLD
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups of at most ``limit`` rows and larger ones with a ``group_size``.

    The first result can take a job's fast path, so only the second needs skew handling. The second
    is None if no group exceeds the limit. Keys must not be null.
    """
    group_sizes = rows.groupBy(*keys).agg(F.count("*").alias("group_size"))
    hot_keys = materialize(group_sizes.filter(F.col("group_size") > limit))
    group_count = hot_keys.count()
    if not group_count:
        return rows, None
    hot_keys = broadcast_if_small(hot_keys, group_count)
    columns = rows.columns
    return rows.join(hot_keys, list(keys), "left_anti").select(columns), rows.join(
        hot_keys, list(keys)
    )


def spread_if_few(
    rows: DataFrame, row_count: int, *together: Column | str
) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    A small input has a few unevenly sized file splits, leaving most cores idle while the largest
    finishes. Large inputs are never shuffled. ``together`` gives the partitioning columns.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, row_count // FEWEST_ROWS_PER_TASK)
    if num_partitions < 2 or row_count > cores * SMALL_INPUT_ROWS_PER_CORE:
        return rows
    return rows.repartition(num_partitions, *together)
