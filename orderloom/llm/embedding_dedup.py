"""Near-duplicate detection for embeddings using an inverted multi-index.

Each distinct vector is assigned to one index cell (as a resident) and probes its nearest cells (as
a visitor). The probe depth is first calibrated against a brute-force search. Within each cell,
visitors and residents are then compared by exact cosine similarity.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm import links
from orderloom.llm.multi_index import MultiIndex, normalize_rows
from orderloom.llm.tables import store, workspace
from orderloom.llm.tasks import Batches, to_list_array, prepare_workers
from orderloom.session import Materializer

# Target cell size for the most frequent label. At this size, comparing a probe with a cell's
# vectors costs about as much as shuffling it to that cell.
VECTORS_PER_CELL = 384
# Approximate per-task limits on a cell's indexed vectors (residents) and probes (visitors).
PART_RESIDENTS = 512
PART_VISITORS = 4096

_MIN_CENTROIDS = 4
_SAMPLE_PER_CENTROID = 8
_CHUNK_VECTORS = 2048
_SYNTHETIC_NEIGHBOURS = 2000


def dedup_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    label: str | None = "label",
    target_recall: float = 0.97,
    max_sample_size: int = 32_768,
    recall_queries: int = 256,
) -> DataFrame:
    """Link rows with the same ``label`` and ``embedding`` cosine similarity >= ``min_cosine``.

    Every link meets the threshold in double precision. The result has one row per input row, with
    ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id`` (the
    minimum non-null id in the row's connected component, including its own) and ``kept`` (whether
    the two ids are equal). Other input columns are dropped.

    The codebooks are fitted on at most ``max_sample_size`` vectors, and every row is indexed. The
    probe depth is chosen to reach ``target_recall`` on two sets: the true neighbours of
    ``recall_queries`` sampled vectors, found by brute force over all rows, and synthetic neighbours
    generated exactly at the threshold. The ``sampled_recall`` column reports recall on the first
    set, or null if that set is empty.

    A row is never linked if its label is null, or if its vector is null, empty, zero, or contains a
    null or non-finite value. Vectors of different dimensions are never linked. With ``label=None``,
    all rows are compared. Every row counts as a vector, even if its id is null or duplicated.
    """
    if not 0 < min_cosine < 1 or not 0 < target_recall <= 1:
        raise ValueError("min_cosine and target_recall must lie between 0 and 1")
    prepare_workers(embeddings.sparkSession)
    items = _items(embeddings, F.col(label) if label else F.lit(0))
    with workspace() as materialize:
        nodes = materialize(links.build_distinct_nodes(items, "space", "vector"))
        sample = (
            nodes.orderBy("hash")
            .select("node", "space", "vector")
            .limit(max_sample_size)
            .toArrow()
        )
        index = embeddings.sparkSession.sparkContext.broadcast(
            _fit_index(nodes, sample)
        )
        queries = sample.take(np.arange(min(recall_queries, len(sample))))
        measured = _measure_probe_depths(nodes, queries, index, min_cosine)
        simulated = _simulate_probe_depths(sample, index.value, min_cosine)
        depth = max(
            _depth_for_recall(counts, target_recall) for counts in (measured, simulated)
        )
        recall = (
            float(measured[: depth + 1].sum() / measured.sum())
            if measured.any()
            else None
        )

        summaries = materialize(
            _compare_cells(
                materialize(_assign_cells(nodes, index, depth)), min_cosine, materialize
            )
        )
        components = links.assign_components(
            items.drop("space", "vector"), nodes, summaries, materialize
        )
        return store(
            components.select(
                F.col("id").alias("vec_id"),
                "n_links",
                "component_id",
                F.equal_null("id", "component_id").alias("kept"),
                F.lit(recall).cast("double").alias("sampled_recall"),
            )
        )


def _items(embeddings: DataFrame, label: Column) -> DataFrame:
    """Fingerprint the input rows, setting ``vector`` to null for rows that cannot be linked.

    Only vectors with the same ``space`` (a hash of the label and dimension) are comparable.
    """
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    is_valid = (
        label.isNotNull() & is_finite & F.exists("embedding", lambda value: value != 0)
    )
    return embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.xxhash64(label, F.array_size("embedding")).alias("space"),
        F.when(is_valid, F.col("embedding")).alias("vector"),
    ).select("*", *links.fingerprint("vector", "space"))


def _unit_vectors(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the vectors as a matrix of L2-normalized rows, zero-padding shorter vectors."""
    lengths = pc.list_value_length(list_array).to_numpy()
    vectors = np.zeros((len(list_array), lengths.max(initial=1)))
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = pc.list_flatten(
        list_array
    ).to_numpy()
    return normalize_rows(vectors)


def _fit_index(nodes: DataFrame, sample: pa.Table) -> MultiIndex:
    max_space_size = nodes.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    target_centroids = max(
        math.ceil(math.sqrt(max_space_size / VECTORS_PER_CELL)), _MIN_CENTROIDS
    )
    n_centroids = min(target_centroids, len(sample) // _SAMPLE_PER_CENTROID)
    vectors = _unit_vectors(sample["vector"]) if len(sample) else np.ones((1, 2))
    return MultiIndex.fit(vectors, max(n_centroids, 1))


def _measure_probe_depths(
    nodes: DataFrame, queries: pa.Table, index: Broadcast, min_cosine: float
) -> np.ndarray:
    """Return a histogram of the probe depths needed to find the queries' true neighbours."""
    search = partial(
        _brute_force_search, queries=queries, index=index, min_cosine=min_cosine
    )
    depth_counts = (
        nodes.select(queries.column_names)
        .mapInArrow(search, "depth long, pairs long")
        .groupBy("depth")
        .agg(F.sum("pairs").alias("pairs"))
        .toArrow()
    )
    return np.bincount(
        depth_counts["depth"].to_numpy(), depth_counts["pairs"].to_numpy()
    )


def _brute_force_search(
    batches: Batches, queries: pa.Table, index: Broadcast, min_cosine: float
) -> Batches:
    query_vecs = _unit_vectors(queries["vector"])
    for chunk in _split_batches(batches):
        vectors = _unit_vectors(chunk["vector"])
        matches = (
            query_vecs[:, : vectors.shape[1]] @ vectors.T[: query_vecs.shape[1]]
            >= min_cosine
        )
        matches &= queries["space"].to_numpy()[:, None] == chunk["space"].to_numpy()
        matches &= queries["node"].to_numpy()[:, None] != chunk["node"].to_numpy()
        assigned_cells = index.value.nearest_cells(vectors, 1)[:, 0]
        for query_idx in np.flatnonzero(matches.any(axis=1)):
            cells, counts = np.unique(
                assigned_cells[matches[query_idx]], return_counts=True
            )
            depths = index.value.depths_to(query_vecs[query_idx], cells)
            yield pa.record_batch({"depth": depths, "pairs": counts})


def _simulate_probe_depths(
    sample: pa.Table, index: MultiIndex, cosine: float
) -> np.ndarray:
    """Return a probe depth histogram for worst-case synthetic neighbours.

    Each neighbour lies exactly at the similarity threshold, in a random direction.
    """
    if not len(sample):
        return np.zeros(0)
    vectors = _unit_vectors(
        sample["vector"].take(np.arange(_SYNTHETIC_NEIGHBOURS) % len(sample))
    )
    vectors = np.pad(vectors, ((0, 0), (0, int(vectors.shape[1] == 1))))
    noise = np.random.default_rng(0).standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    cells = index.nearest_cells(
        cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal, 1
    )
    return np.bincount(np.concatenate(list(map(index.depths_to, vectors, cells))))


def _depth_for_recall(counts: np.ndarray, recall: float) -> int:
    return max(int(np.searchsorted(np.cumsum(counts), recall * counts.sum())), 1)


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _CHUNK_VECTORS):
            yield batch.slice(start, _CHUNK_VECTORS)


def _assign_cells(nodes: DataFrame, index: Broadcast, depth: int) -> DataFrame:
    def add_nearest_cells(batches: Batches) -> Batches:
        for chunk in _split_batches(batches):
            cells = index.value.nearest_cells(_unit_vectors(chunk["vector"]), depth)
            offsets = np.arange(len(cells) + 1) * cells.shape[1]
            yield chunk.append_column(
                "cells", to_list_array(cells.ravel().astype(np.int32), offsets)
            )

    nodes = nodes.select("node", "copies", "space", "vector")
    return nodes.mapInArrow(
        add_nearest_cells, f"{nodes.schema.toDDL()}, cells array<int>"
    )


def _compare_cells(
    indexed: DataFrame, min_cosine: float, keep: Materializer
) -> DataFrame:
    """Compare every partition of a cell's indexed vectors with every partition of its probes.

    Each vector also probes its own cell, so vectors in the same cell are compared with each other.
    """

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, min_cosine)

    is_resident = F.col("resident")
    exploded_cells = F.posexplode(F.array_prepend("cells", F.col("cells")[0])).alias(
        "turn", "cell"
    )
    cell_entries = links.with_partition_counts(
        indexed.select("*", exploded_cells).withColumn("resident", F.col("turn") == 0),
        ["space", "cell"],
        keep,
        resident_parts=is_resident.cast("int") / PART_RESIDENTS,
        visitor_parts=(~is_resident).cast("int") / PART_VISITORS,
    )

    def select_by_role(resident_col: str, visitor_col: str) -> Column:
        return F.when(is_resident, F.col(resident_col)).otherwise(F.col(visitor_col))

    partition_id = F.pmod(
        F.xxhash64("node"), select_by_role("resident_parts", "visitor_parts")
    )
    return (
        cell_entries.withColumn("own", partition_id)
        .withColumn("others", select_by_role("visitor_parts", "resident_parts"))
        .withColumn("other", links.explode_partition_ids("others"))
        .select(
            *indexed.columns,
            "cell",
            "resident",
            select_by_role("own", "other").alias("resident_part"),
            select_by_role("other", "own").alias("visitor_part"),
        )
        .groupBy("space", "cell", "resident_part", "visitor_part")
        .applyInArrow(compare, links.EDGE_SUMMARY_SCHEMA)
    )


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    vectors = _unit_vectors(tile["vector"])
    nodes = tile["node"].to_numpy()
    is_resident = tile["resident"].to_numpy()
    resident_rows = np.flatnonzero(is_resident)
    visitor_rows = np.flatnonzero(~is_resident)
    a, b = np.nonzero(vectors[resident_rows] @ vectors[visitor_rows].T >= min_cosine)
    a, b = resident_rows[a], visitor_rows[b]
    # Deduplicate pairs that probe each other's cells: count them in the smaller node id's cell.
    cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), -1)
    is_mutual = np.zeros(len(a), bool)
    assigned_cells = cells[b, 0]
    for probed_cells in cells.T:
        is_mutual |= probed_cells[a] == assigned_cells
    is_canonical = ~is_mutual | (nodes[a] < nodes[b])
    return links.summarize_edges(tile, a[is_canonical], b[is_canonical])
