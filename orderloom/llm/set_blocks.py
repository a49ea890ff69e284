"""Prefix-filter blocking of distinct sets, with a signature tree join within each block.

Similar sets share one of their rarest shingles. Each such shingle maps to a block, keyed by one of
the sets that contain it, so near-duplicates land in a few blocks and boilerplate creates none. A
large block is split into partitions, and each pair of partitions is joined in its own task by
traversing their trees.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm import links
from orderloom.llm.arrays import counts_to_offsets
from orderloom.llm.signature_tree import (
    SignatureTree,
    common_bits,
    build_shared_token_bitmaps,
)
from orderloom.operators.joins import broadcast_if_small, lookup
from orderloom.session import Materializer

# Approximate maximum number of sets, and of shingles, in one partition of a block.
PART_SETS = 512
PART_SHINGLES = 500_000


def assign_blocks(nodes: DataFrame, percent: int) -> DataFrame:
    """Return each node that can have edges, with its shared ``shingles`` and its ``blocks``.

    With shingles ordered rarest first, similar sets share one of the first ``size - overlap + 1``
    (Chaudhuri, Ganti and Kaushik, 2006). Shingles unique to a node sort first and yield no
    candidates. A node's ``reach`` in a block is the length of the suffix of its ordered shingles
    that starts at its first shingle in that block.
    """
    postings = nodes.select("node", F.explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("node").alias("block"))
        .filter("holders > 1")
    )
    sorted_by_frequency = F.sort_array(
        F.collect_list(F.struct("holders", "shingle", "block"))
    )
    prefix_length = F.size("ranked") - F.expr(f"(size * {percent} + 99) div 100") + 1

    def with_suffix_length(block: Column) -> Column:
        suffix_length = F.size("ranked") - F.array_position("prefix", block) + 1
        return F.struct(block.alias("block"), suffix_length.alias("reach"))

    return (
        lookup(postings, shared_shingles, ["shingle"])
        .repartition("node")
        .groupBy("node")
        .agg(sorted_by_frequency.alias("ranked"))
        .join(nodes.select("node", "size", "copies"), "node")
        .filter(prefix_length > 0)
        .withColumn("prefix", F.slice("ranked.block", 1, prefix_length.cast("int")))
        .select(
            "node",
            "size",
            "copies",
            F.col("ranked.shingle").alias("shingles"),
            F.transform(F.array_distinct("prefix"), with_suffix_length).alias("blocks"),
        )
    )


def count_links(sets: DataFrame, percent: int, keep: Materializer) -> DataFrame:
    """Return edge summaries that count every edge once, joining all partition pairs of a block."""
    members = sets.select("*", F.inline("blocks"))
    members = links.with_partition_counts(
        members, ["block"], keep, parts=_partition_load()
    )
    earlier_blocks = F.filter(
        "blocks.block", lambda other_block: other_block < F.col("block")
    )
    return keep(
        _join_partitions(
            members,
            _hash_partition_id("parts"),
            F.col("parts"),
            percent,
            earlier_blocks,
        )
    )


def connect(sets: DataFrame, percent: int, keep: Materializer) -> DataFrame:
    """Return edge summaries that preserve connectivity, skipping sets that are already connected.

    The first pass joins each partition of a block with partition 0, which holds the block's most
    representative set. This connects a cluster of near-duplicates of any size. The second pass
    compares only the sets outside a block's largest component with the others.
    """
    members = sets.select("*", F.inline("blocks"))
    block_stats = members.groupBy("block").agg(
        F.ceil(F.sum(_partition_load())).alias("parts"),
        F.min("size").alias("smallest"),
        F.max_by("node", F.struct(F.col("reach") / F.col("size"), "copies")).alias(
            "typical"
        ),
    )
    large_blocks = keep(block_stats.filter("parts > 1"))
    n_large_blocks = large_blocks.count()
    members = (
        members.join(
            broadcast_if_small(large_blocks, n_large_blocks), "block", "left"
        ).fillna(1, ["parts", "smallest"])
        # Two sets only need to be compared in the block of their first shared shingle.
        .filter(
            (100 + percent) * F.col("reach")
            >= percent * (F.col("size") + F.col("smallest"))
        )
    )
    partition_id = F.when(F.col("node") == F.col("typical"), 0).otherwise(
        _hash_partition_id("parts")
    )
    summaries = keep(_join_partitions(members, partition_id, F.lit(1), percent))
    if not n_large_blocks:
        return summaries
    return summaries.union(
        keep(
            _join_outer_members(
                members.filter(partition_id > 0), summaries, percent, keep
            )
        )
    )


def _join_outer_members(
    members: DataFrame, summaries: DataFrame, percent: int, keep: Materializer
) -> DataFrame:
    members = members.join(links.find_connected_components(summaries), "node", "left")
    members = keep(members.withColumn("component", F.coalesce("component", "node")))
    disconnected_blocks = (
        members.groupBy("block", "component")
        .count()
        .groupBy("block")
        .agg(
            F.max(F.struct("count", "component")).alias("main"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
    )
    is_outside_main = F.col("component") != F.col("main.component")
    members = links.with_partition_counts(
        lookup(members, disconnected_blocks, ["block"]),
        ["block"],
        keep,
        outer_parts=F.when(is_outside_main, _partition_load()),
        inner_parts=F.when(~is_outside_main, _partition_load()),
    )
    outer_parts = F.col("outer_parts")
    partition_id = F.when(is_outside_main, _hash_partition_id("outer_parts")).otherwise(
        outer_parts + _hash_partition_id("inner_parts")
    )
    members = members.withColumn("parts", outer_parts + F.col("inner_parts"))
    return _join_partitions(members, partition_id, outer_parts, percent)


def _partition_load() -> Column:
    """Return the fraction of a partition's capacity that a set uses."""
    return F.greatest(
        F.lit(1 / PART_SETS), F.least(F.col("size") / PART_SHINGLES, F.lit(1))
    )


def _hash_partition_id(parts: str) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(parts)), parts)


def _join_partitions(
    members: DataFrame,
    part: Column,
    n_leading: Column,
    percent: int,
    met_in: Column | None = None,
) -> DataFrame:
    """Join each of the first ``n_leading`` partitions of a block with all of its partitions.

    A pair is skipped if its ``met_in`` arrays overlap, because it is counted in another block.
    """

    def join_partition_pair(key: tuple, sets: pa.Table) -> pa.Table:
        return _join_trees(sets, key[1].as_py(), key[2].as_py(), percent)

    replication_factor = F.when(part < n_leading, F.col("parts")).otherwise(n_leading)
    met_in = F.array().cast("array<long>") if met_in is None else met_in
    return (
        members.withColumns(
            {"part": part, "partners": replication_factor, "met_in": met_in}
        )
        .withColumn("other", links.explode_partition_ids("partners"))
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .select(
            "block",
            "low",
            "high",
            "part",
            "node",
            "size",
            "copies",
            "shingles",
            "met_in",
        )
        .groupBy("block", "low", "high")
        .applyInArrow(join_partition_pair, links.EDGE_SUMMARY_SCHEMA)
    )


def _join_trees(sets: pa.Table, low: int, high: int, percent: int) -> pa.Table:
    shingle_bitmaps = _build_bitmaps(sets["shingles"])
    block_bitmaps = _build_bitmaps(sets["met_in"])
    sizes = sets["size"].to_numpy()
    partition_ids = sets["part"].to_numpy()
    trees = {
        part: SignatureTree(
            shingle_bitmaps, sizes, np.flatnonzero(partition_ids == part)
        )
        for part in {low, high}
    }
    left, right = trees[low].join(trees[high], percent)
    is_new_pair = common_bits(block_bitmaps, left, block_bitmaps, right) == 0
    return links.summarize_edges(sets, left[is_new_pair], right[is_new_pair])


def _build_bitmaps(lists: pa.ChunkedArray) -> np.ndarray:
    offsets = counts_to_offsets(pc.list_value_length(lists).to_numpy())
    return build_shared_token_bitmaps(pc.list_flatten(lists).to_numpy(), offsets)
