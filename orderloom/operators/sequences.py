"""Ordered window operations for skewed data, where one key may hold a third of all rows.

Rows are range-partitioned by (key, order) into evenly sized blocks. Window functions run within
each block, and the key-wide window only processes the rows at block boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.running import with_range_blocks
from orderloom.operators.skew import LARGE_GROUP_THRESHOLD, split_large_groups
from orderloom.session import materialize, get_shuffle_partitions

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def fill_from_nearest_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], fill_col: str
) -> DataFrame:
    """Forward-fill ``fill_col`` within each key, returning only the rows where it was null.

    Falls back to a backward fill, and leaves the value null if the key has no non-null values.
    Keys must not be null, and ``order_by`` must be unique within a key.
    """
    block_window = Window.partitionBy(*keys, "block").orderBy(*order_by)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    null_or_boundary_rows = materialize(
        _repartition_by_block(df, *keys, *order_by)
        .withColumns(
            {
                "latest": F.last(fill_col, ignorenulls=True).over(running_window),
                "earliest": F.first(fill_col, ignorenulls=True).over(running_window),
                "ends_block": F.isnull(F.lead("block").over(block_window)),
            }
        )
        .filter(F.isnull(fill_col) | F.col("ends_block"))
    )
    key_window = Window.partitionBy(*keys).orderBy("block")
    fallback_value = F.coalesce(
        F.last("latest", ignorenulls=True).over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.first("earliest", ignorenulls=True).over(
            key_window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
    )
    fallbacks = null_or_boundary_rows.filter("ends_block").select(
        *keys, "block", fallback_value.alias("fallback")
    )
    return (
        null_or_boundary_rows.filter(F.isnull(fill_col))
        .join(fallbacks, [*keys, "block"])
        .withColumn(fill_col, F.coalesce("latest", "fallback"))
        .select(df.columns)
    )


def collapse_runs(
    events: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value_col: str,
    limit: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Collapse each key's consecutive events with the same ``value_col`` into one row per run.

    Each run has a 1-based ``run_no``, a ``length``, the ``order_by`` value of its first event as
    ``start``, and the next run's start as ``next_start``. Keys must not be null. ``order_by`` must
    be unique within a key, and nulls sort first. Only keys with more than ``limit`` events are
    split into blocks.
    """
    regular, skewed = split_large_groups(events, keys, limit)
    runs = _find_runs(regular, keys, order_by, value_col)
    if skewed is None:
        return runs
    block_runs = _find_runs(
        _repartition_by_block(skewed, *keys, order_by),
        [*keys, "block"],
        order_by,
        value_col,
    )
    return runs.unionByName(
        _merge_runs_across_blocks(materialize(block_runs), keys, value_col)
    )


def _repartition_by_block(df: DataFrame, *order_by: str) -> DataFrame:
    """Apply ``with_range_blocks`` and repartition by block id for a subsequent window.

    The window's own hash partitioning would assign several blocks to the same task.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return with_range_blocks(df, *order_by).repartitionById(num_partitions, "block")


def _find_runs(
    events: DataFrame, keys: Sequence[str], order_by: str, value_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_by)
    next_position = F.coalesce(F.lead("position").over(window), F.col("events") + 1)
    return (
        events.withColumns(
            {
                "position": F.row_number().over(window),
                "events": F.count("*").over(window.rowsBetween(*_UNBOUNDED_FRAME)),
                "repeats": F.equal_null(value_col, F.lag(value_col).over(window)),
            }
        )
        .filter("position = 1 OR NOT repeats")
        .select(
            *keys,
            value_col,
            F.row_number().over(window).alias("run_no"),
            F.col(order_by).alias("start"),
            F.lead(order_by).over(window).alias("next_start"),
            (next_position - F.col("position")).alias("length"),
        )
    )


def _merge_runs_across_blocks(
    block_runs: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Merge per-block runs. Only a block's first and last runs can cross a block boundary."""
    block_runs = block_runs.withColumnRenamed("run_no", "piece_no")
    is_boundary = F.expr("piece_no = 1 OR next_start IS NULL")
    key_window = Window.partitionBy(*keys).orderBy("block", "piece_no")
    # Wrap in a struct to distinguish a null value from a missing previous row.
    continues_run = F.equal_null(
        F.struct(value_col), F.lag(F.struct(value_col)).over(key_window)
    )
    run_increment = F.when(F.col("piece_no") > 1, F.col("piece_no") - 1).otherwise(
        (~continues_run).cast("int")
    )
    boundaries = block_runs.filter(is_boundary).withColumns(
        {
            "run_no": F.sum(run_increment).over(key_window),
            "next_start": F.coalesce("next_start", F.lead("start").over(key_window)),
        }
    )
    boundary_runs = boundaries.groupBy(*keys, "run_no", value_col).agg(
        F.min_by("start", "block").alias("start"),
        F.max_by("next_start", "block").alias("next_start"),
        F.sum("length").alias("length"),
    )
    inner_runs = (
        block_runs.filter(~is_boundary)
        .join(
            boundaries.filter("piece_no = 1").select(*keys, "block", "run_no"),
            [*keys, "block"],
        )
        .withColumn("run_no", F.expr("run_no + piece_no - 1"))
    )
    return boundary_runs.unionByName(inner_runs.select(boundary_runs.columns))
