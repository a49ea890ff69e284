"""Join helpers for skewed keys, null keys, and small inputs joined to very large tables."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.measures import ColumnStats, compute_column_stats

# Maximum incoming keys to broadcast to avoid shuffling the stored table: about 30 MB.
BROADCAST_KEY_LIMIT = 500_000
# Maximum narrow rows to broadcast to avoid shuffling the other side: at most about 100 MB.
BROADCAST_ROW_LIMIT = 250_000
# Maximum 64-bit words in a broadcast key bitmap (must be a power of two): about 50 MB when hashed.
SCREEN_WORDS = 1 << 20


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if it has at most ``BROADCAST_ROW_LIMIT`` rows.

    Spark's 10 MB auto-broadcast threshold is too low when the other side is very large. Tables
    above the row limit fall back to a shuffle join.
    """
    return F.broadcast(table) if row_count <= BROADCAST_ROW_LIMIT else table


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a lookup ``table`` with few rows per key.

    Adaptive query execution broadcasts the table if it is small, and otherwise splits the skewed
    partitions of ``rows`` across tasks. Splitting requires both sides to come directly from a
    shuffle, which is not the case for a table just aggregated on the join keys. The rebalance
    hint adds that shuffle. For a table read from files, a plain join is enough.
    """
    return rows.join(table.hint("rebalance"), list(keys), how)


def prefilter_by_bitmap(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Return rows that may match a key in ``table`` (``left_semi``) or cannot (``left_anti``).

    Avoids shuffling ``rows`` by broadcasting a bounded-size bitmap of key hashes. The false
    positive rate grows with the number of keys, so an exact join must follow. The keys must have
    the same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    # Use a bit mask: modulo is nullable, so Spark would hash every key again for the null check.
    word = F.shiftright(key_hash, 6).bitwiseAND(SCREEN_WORDS - 1)
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = table.groupBy(word.alias("screen_word")).agg(
        F.bit_or(bit).alias("screen_bits")
    )
    is_set = (word == F.col("screen_word")) & (
        bit.bitwiseAND(F.col("screen_bits")) != 0
    )
    return rows.join(F.broadcast(bitmap), is_set, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"right_{key}" for key in keys}
    conditions = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def union_all(*parts: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Aggregating the result can replace a full outer join of the inputs, using a single shuffle.
    """
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)


def prune_by_keys(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    stats: ColumnStats | None = None,
) -> DataFrame:
    """Prune ``stored`` to a superset of the rows matching ``incoming``, without a shuffle.

    The incoming range of the first key is pushed down to the scan. Up to ``BROADCAST_KEY_LIMIT``
    incoming keys, which must be fixed-width, are also broadcast, so a typical load never shuffles
    the stored table. Above that limit, exact filtering is left to the caller's join. Pass
    ``stats`` to reuse precomputed statistics for the first key in ``incoming``.
    """
    stats = stats or compute_column_stats(incoming, keys[0])[0]
    pruned = stored.filter(F.col(keys[0]).between(stats.low, stats.high))
    if stats.rows > BROADCAST_KEY_LIMIT:
        return pruned
    return pruned.join(F.broadcast(incoming.select(*keys)), list(keys), "left_semi")


def filter_by_keys(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``stored`` to ``incoming`` using ``prune_by_keys``, shuffling only if needed."""
    (stats,) = compute_column_stats(incoming, keys[0])
    pruned = prune_by_keys(stored, incoming, keys, stats)
    if stats.rows <= BROADCAST_KEY_LIMIT:
        return pruned
    return pruned.join(
        incoming.select(*keys).distinct().hint("merge"), list(keys), "left_semi"
    )
