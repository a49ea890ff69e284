"""Similarity join helpers for exact deduplication, skew handling and connected components.

Identical items collapse into one *node*. Nodes are compared within *blocks*, and a large block is
split into partitions that are compared pairwise in separate tasks. Instead of emitting every edge,
a task emits one row per linked node, with its local link count and its local component's root.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.tasks import Batches, prepare_workers
from orderloom.operators.joins import broadcast_if_small, lookup
from orderloom.operators.linking import connected_components
from orderloom.session import Materializer

FINGERPRINT_COLUMNS = ["hash", "second_hash"]
EDGE_SUMMARY_SCHEMA = "node long, root long, n_links long"
# Once graph contraction leaves at most this many edges (16 MB), a single task resolves the rest.
FEW_LINKS = 1_000_000


def fingerprint(*columns: str) -> list[Column]:
    """Return ``FINGERPRINT_COLUMNS``: a 128-bit hash of ``columns``, null if the first is null."""
    return [
        F.when(F.isnotnull(columns[0]), F.xxhash64(F.lit(seed), *columns)).alias(name)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    ]


def build_distinct_nodes(items: DataFrame, *columns: str) -> DataFrame:
    """Return one ``node`` per fingerprint, with its ``columns``, ``copies`` and ``least_id``.

    Node ids are non-deterministic, so the caller must materialize the result.
    """
    return (
        items.dropna(subset=FINGERPRINT_COLUMNS)
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("id").alias("least_id"),
            *(F.first(name).alias(name) for name in columns),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def with_partition_counts(
    rows: DataFrame, block_keys: Sequence[str], keep: Materializer, **loads: Column
) -> DataFrame:
    """Add a column per named load with the number of partitions the row's block needs.

    Each partition holds a total load of 1.
    """
    counts = rows.groupBy(*block_keys).agg(
        *(F.ceil(F.sum(c)).alias(name) for name, c in loads.items())
    )
    large_blocks = keep(counts.filter(F.array_max(F.array(*loads)) > 1))
    joined = rows.join(
        broadcast_if_small(large_blocks, large_blocks.count()), list(block_keys), "left"
    )
    return joined.withColumns({name: F.greatest(name, F.lit(1)) for name in loads})


def explode_partition_ids(parts: str) -> Column:
    """Explode to one row per partition id in ``[0, parts)``."""
    return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))


def summarize_edges(nodes: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Summarize the edges between rows ``a`` and ``b`` of ``nodes`` as ``EDGE_SUMMARY_SCHEMA``."""
    node_ids = nodes["node"].to_numpy()
    copies = nodes["copies"].to_numpy()
    degrees = np.bincount(a, copies[b], len(nodes)) + np.bincount(
        b, copies[a], len(nodes)
    )
    linked_idx = np.flatnonzero(degrees)
    roots = _min_reachable_nodes(a, b, len(nodes))[linked_idx]
    degrees = degrees[linked_idx].astype(np.int64)
    return pa.table(
        {"node": node_ids[linked_idx], "root": node_ids[roots], "n_links": degrees}
    )


def find_connected_components(summaries: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its ``component``, identified by one of its member nodes."""
    prepare_workers(summaries.sparkSession)
    return connected_components(
        summaries.selectExpr("node AS a", "root AS b"),
        FEW_LINKS,
        lambda edges: edges.coalesce(1).mapInArrow(
            _resolve_components_locally, "node long, component long"
        ),
    )


def assign_components(
    items: DataFrame, nodes: DataFrame, summaries: DataFrame, keep: Materializer
) -> DataFrame:
    """Add each item's ``n_links``, ``component`` (null if it has no links) and ``component_id``.

    ``component_id`` is the minimum id in the item's connected component, including its own.
    """
    link_counts = summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = keep(
        nodes.join(
            link_counts.join(find_connected_components(summaries), "node"),
            "node",
            "left",
        )
        .select(
            *FINGERPRINT_COLUMNS,
            "least_id",
            F.coalesce("component", "node").alias("component"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    assignments = lookup(linked_nodes, component_ids, ["component"]).drop("least_id")
    # Items with a null fingerprint bypass the join, where they would all skew into one task.
    null_key_items = items.filter(F.isnull(FINGERPRINT_COLUMNS[0]))
    return (
        items.dropna(subset=FINGERPRINT_COLUMNS)
        .join(assignments, FINGERPRINT_COLUMNS, "left")
        .unionByName(null_key_items, allowMissingColumns=True)
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .fillna(0, ["n_links"])
        .drop(*FINGERPRINT_COLUMNS)
    )


def _resolve_components_locally(batches: Batches) -> Batches:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, endpoints = np.unique(
            [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
        )
        roots = _min_reachable_nodes(*endpoints.reshape(2, -1), len(nodes))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def _min_reachable_nodes(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """Return the minimum node reachable from each node, using hooking and pointer jumping."""
    roots = np.arange(count)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots
