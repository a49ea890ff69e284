"""Running totals, row numbers and exact order statistics for groups too large for one task.

Each group is range-partitioned into blocks. Window functions run within each block, and the
group-wide window only processes one total per block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import null_safe_join
from orderloom.session import materialize


def with_range_blocks(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition by ``order_by`` into similarly sized blocks and add the ``block`` number.

    Partition boundaries are sampled, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn("block", F.spark_partition_id())


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a running total, including the current row, for each ``name: value`` in ``sums``.

    Totals are computed over the whole table, or per group of ``keys``. ``order_by`` must be unique
    within that scope, and keys and values must not be null.
    """
    blocks = materialize(with_range_blocks(df, *keys, *order_by))
    block_keys = [*keys, "block"]
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = blocks.groupBy(*block_keys).agg(
        *(
            F.sum(F.sum(value)).over(offset_window).alias(name)
            for name, value in sums.items()
        )
    )
    window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.zeroifnull(name) + F.sum(value).over(window)
        for name, value in sums.items()
    }
    return blocks.join(offsets, block_keys).withColumns(totals).drop("block")


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as ``place``, distributing the computation across tasks."""
    return with_running_totals(df, order_by, {"place": F.lit(1)}, keys)


def quantile_position(numerator: int, denominator: int) -> Callable[[Column], Column]:
    """Return a rank function for ``order_statistics``: ``ceil(size * numerator / denominator)``."""
    return lambda size: F.call_function(
        "div", size * numerator + (denominator - 1), F.lit(denominator)
    )


def order_statistics(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return each group's ``size`` and its exact values at the given ranks in ascending order.

    ``value_counts`` has a ``weight`` for each distinct non-null value of a group, and is read
    twice. Each function in ``rank_fns`` maps the group size to a 1-based rank. A coarse histogram
    identifies the blocks containing the target ranks, and only those blocks are sorted.
    """
    binned = value_counts.withColumn("block", _value_block(F.col(value_col)))
    group_window = Window.partitionBy(*keys)
    target_ranks = {name: rank_fn(F.col("size")) for name, rank_fn in rank_fns.items()}
    preceding_weight = F.col("before")
    cumulative_weight = F.col("through")
    contains_target_rank = F.lit(False)
    for rank in target_ranks.values():
        contains_target_rank |= (preceding_weight < rank) & (rank <= cumulative_weight)
    target_blocks = (
        binned.groupBy(*keys, "block")
        .agg(F.sum("weight").alias("block_weight"))
        .withColumns(
            {
                "through": F.sum("block_weight").over(group_window.orderBy("block")),
                "size": F.sum("block_weight").over(group_window),
            }
        )
        .withColumn("before", cumulative_weight - F.col("block_weight"))
        .filter(contains_target_rank)
        .select(*keys, "block", "before", "size")
    )
    block_window = Window.partitionBy(*keys, "block").orderBy(value_col)
    return (
        null_safe_join(binned, target_blocks, [*keys, "block"])
        .withColumn("through", preceding_weight + F.sum("weight").over(block_window))
        .groupBy(*keys, "size")
        .agg(
            *(
                F.min(F.when(cumulative_weight >= rank, F.col(value_col))).alias(name)
                for name, rank in target_ranks.items()
            )
        )
    )


def _value_block(value: Column) -> Column:
    """Assign a log-scale bin about 0.1% wide; 20,000 bins cover every order line amount."""
    number = value.cast("double")
    return F.floor(F.signum(number) * F.log1p(F.abs(number)) * 1000)
