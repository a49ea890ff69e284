"""Tests that multi-index search has high recall and no false positives against brute force."""

import math

import numpy as np
import pytest

from orderloom.llm import embedding_dedup, links
from orderloom.llm.embedding_dedup import dedup_embeddings
from orderloom.llm.multi_index import MultiIndex, normalize_rows
from tests.llm.support import collect_by_id, brute_force_components
from tests.support import LARGE_DATA_CONF, settings, collect_tuples

SCHEMA = "vec_id long, embedding array<double>, label int"


def embeddings(spark, vectors, labels):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    return spark.createDataFrame(rows, SCHEMA)


def test_cells_are_probed_in_distance_order():
    vectors = normalize_rows(np.random.default_rng(1).standard_normal((200, 9)))
    index = MultiIndex.fit(vectors, 6)
    centroids = np.array(
        [[*a, *b] for a in index.codebooks[0] for b in index.codebooks[1]]
    )
    expected_order = np.argsort(((vectors[:, None] - centroids) ** 2).sum(axis=2))
    for depth in (1, 4, 36, 99):
        assert np.array_equal(
            index.nearest_cells(vectors, depth), expected_order[:, :depth]
        )
    assert index.depths_to(vectors[0], expected_order[0]).tolist() == list(range(1, 37))


def test_recall_holds_for_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(2)
    centroids = np.repeat(normalize_rows(rng.standard_normal((1500, 64))), 4, axis=0)
    vectors = normalize_rows(centroids + 0.034 * rng.standard_normal(centroids.shape))
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    exact_counts = ((vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)).sum(
        axis=1
    ) - 1
    actual = collect_by_id(
        dedup_embeddings(embeddings(spark, 3 * vectors, labels)), "vec_id"
    )
    actual_counts = np.array([actual[vec_id].n_links for vec_id in range(len(vectors))])
    assert exact_counts.sum() > 4000 and all(actual_counts <= exact_counts)
    assert actual_counts.sum() >= 0.97 * exact_counts.sum()
    assert 0.97 <= actual[0].sampled_recall <= 1


def test_splitting_hot_cell_preserves_all_links(spark, monkeypatch):
    rng = np.random.default_rng(3)
    dense_cluster = 1 + 0.25 * rng.standard_normal((150, 8))
    vectors = np.vstack(
        (
            dense_cluster,
            dense_cluster[:1].repeat(60, axis=0),
            rng.standard_normal((200, 8)),
        )
    )
    monkeypatch.setattr(embedding_dedup, "PART_RESIDENTS", 20)
    monkeypatch.setattr(embedding_dedup, "PART_VISITORS", 70)
    monkeypatch.setattr(links, "FEW_LINKS", 10)
    df = embeddings(spark, vectors, np.arange(len(vectors)))
    with settings(spark, LARGE_DATA_CONF):
        result_df = dedup_embeddings(
            df, label=None, target_recall=1, recall_queries=1000
        )
    actual = collect_by_id(result_df, "vec_id")
    similarities = normalize_rows(vectors) @ normalize_rows(vectors).T
    expected = brute_force_components(
        len(vectors), lambda a, b: similarities[a, b] >= 0.93
    )
    assert [
        (actual[n].n_links, actual[n].component_id) for n in range(len(vectors))
    ] == expected
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual.values())


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *[
            (1, [1.0, 2.0], 0),
            (1, [1.0, 2.0], 0),
            (2, [1e300, 2e300], 0),
            (None, [2.0, 4.0], 0),
        ],
        *[(3, [1.0, 2.0], 1), (4, [1.0, 2.0, 0.0], 0)],
        *[(5, [1.0, 2.0], None), (6, [1.0, 2.0], None)],
        *((vec_id, vector, 0) for vec_id, vector in enumerate(2 * invalid_vectors, 7)),
    ]
    colliding_columns = [
        "*",
        "vec_id AS node",
        "label AS kept",
        "label AS vector",
        "label AS id",
    ]
    result_df = dedup_embeddings(
        spark.createDataFrame(rows, SCHEMA).selectExpr(*colliding_columns)
    )
    assert collect_tuples(result_df.drop("sampled_recall")) == [
        *[(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False)],
        *((vec_id, 0, vec_id, True) for vec_id in range(3, 19)),
        (None, 3, 1, False),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [5.0], 1)]])
def test_handles_empty_and_single_row_input(spark, rows):
    result_df = dedup_embeddings(spark.createDataFrame(rows, SCHEMA))
    assert collect_tuples(result_df) == [(1, 0, 1, True, None)] * len(rows)
