"""Tests that the Jaccard similarity join finds exactly the same pairs as brute force."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import GroupedData

from orderloom.llm import links, set_blocks, signature_tree, tables
from orderloom.llm.arrays import counts_to_offsets
from orderloom.llm.jaccard_join import drop_near_duplicates, jaccard_join
from orderloom.llm.signature_tree import SignatureTree, build_shared_token_bitmaps
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    brute_force_components,
    generate_words,
)
from tests.support import LARGE_DATA_CONF, settings, collect_tuples


def is_jaccard_similar(a, b, percent):
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def build_signature_tree(token_sets):
    sizes = np.array([len(tokens) for tokens in token_sets])
    bitmaps = build_shared_token_bitmaps(
        np.array([token for tokens in token_sets for token in tokens]),
        counts_to_offsets(sizes),
    )
    return SignatureTree(bitmaps, sizes, np.arange(len(token_sets)))


def test_signature_tree_finds_all_matches_and_prunes_most_comparisons(monkeypatch):
    rng, comparison_counts = Random(6), []
    token_sets = [
        set(rng.sample(range(n % 100 * 30, n % 100 * 30 + 24), 20)) for n in range(400)
    ]
    original_common_bits = signature_tree.common_bits
    monkeypatch.setattr(
        signature_tree,
        "common_bits",
        lambda *args: comparison_counts.append(len(args[1]))
        or original_common_bits(*args),
    )
    tree = build_signature_tree(token_sets)
    actual = sorted(tuple(sorted(pair)) for pair in zip(*tree.join(tree, 70)))
    all_pairs = list(combinations(range(len(token_sets)), 2))
    assert (
        actual
        == [
            (a, b)
            for a, b in all_pairs
            if is_jaccard_similar(token_sets[a], token_sets[b], 70)
        ]
        != []
    )
    assert sum(comparison_counts) < len(all_pairs) / 20


@pytest.mark.parametrize(
    ("size", "percent", "large", "counted"),
    [
        (4, 85, False, True),
        (5, 80, True, True),
        (1, 75, True, False),
        (2, 100, False, False),
    ],
)
def test_link_counts_and_components_match_brute_force(
    spark, monkeypatch, size, percent, large, counted
):
    rng = Random(percent)
    footer = generate_words(rng, 12)
    texts = [
        generate_words(rng, count) + footer for count in (1, 2, 30, 60, 60, 90, 200)
    ]
    texts += [["one"], ["One"], ["one", "two"], ["É"], ["é"], []]
    for _ in range(220):
        variant = list(rng.choice(texts))
        pos = rng.randint(0, len(variant))
        variant[pos : pos + rng.randint(0, 2)] = generate_words(rng, rng.randint(0, 2))
        texts.append(variant)
    if large:
        monkeypatch.setattr(tables, "BROADCAST_KEYS", 0)
        monkeypatch.setattr(set_blocks, "PART_SETS", 4)
        monkeypatch.setattr(links, "FEW_LINKS", 10)
    with settings(spark, LARGE_DATA_CONF if large else {}):
        actual = collect_by_id(
            jaccard_join(
                make_corpus(spark, map(" ".join, texts)), size, percent, counted
            )
        )
    lowercase_texts = [[word.encode().lower() for word in text] for text in texts]
    shingle_sets = [
        {
            tuple(text[pos : pos + size])
            for pos in range(max(len(text) - size + 1, bool(text)))
        }
        for text in lowercase_texts
    ]
    link_counts, components = zip(
        *brute_force_components(
            len(shingle_sets),
            lambda a, b: is_jaccard_similar(shingle_sets[a], shingle_sets[b], percent),
        )
    )
    assert tuple(actual[n].component_id for n in range(len(shingle_sets))) == components
    assert (
        not counted
        or tuple(actual[n].n_links for n in range(len(shingle_sets))) == link_counts
    )
    assert [actual[n].n_shingles for n in range(len(shingle_sets))] == [
        len(shingles) for shingles in shingle_sets
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = Random(7)
    base_words = [f"w{i}" for i in range(100)]
    shuffled_counts = []
    texts = [base_words]
    for _ in range(600):
        edit_positions = rng.sample(range(100), rng.randint(1, 3))
        texts.append(
            [
                rng.choice("ab") if pos in edit_positions else word
                for pos, word in enumerate(base_words)
            ]
        )
    original_apply = GroupedData.applyInArrow

    def record_group_sizes(groups, func, schema):
        if schema == links.EDGE_SUMMARY_SCHEMA:
            shuffled_counts.extend(row["count"] for row in groups.count().collect())
        return original_apply(groups, func, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", record_group_sizes)
    monkeypatch.setattr(set_blocks, "PART_SETS", 4)
    documents = make_corpus(spark, map(" ".join, texts))
    components = collect_tuples(jaccard_join(documents))
    optimized_row_count = sum(shuffled_counts)
    assert components == collect_tuples(
        jaccard_join(documents, count_links=True).drop("n_links")
    )
    assert optimized_row_count < (sum(shuffled_counts) - optimized_row_count) / 5


def test_handles_edge_case_rows(spark):
    long_doc_words = [f"w{i}" for i in range(60_000)]
    rows = [
        *[(None, "A\tb"), (None, "alone"), (1, "a  b"), (1, "a  b"), (1, "other")],
        *[
            (2, None),
            (3, ""),
            (4, " \n"),
            (5, " ".join(long_doc_words)),
            (6, " ".join(long_doc_words[100:])),
        ],
    ]
    ids, texts = zip(*rows)
    assert collect_tuples(
        jaccard_join(make_corpus(spark, texts, ids), count_links=True)
    ) == [
        *[
            (1, 1, 1, 0),
            (1, 1, 1, 2),
            (1, 1, 1, 2),
            (2, 0, 2, 0),
            (3, 0, 3, 0),
            (4, 0, 4, 0),
        ],
        *[(5, 59_996, 5, 1), (6, 59_896, 5, 1), (None, 1, 1, 2), (None, 1, None, 0)],
    ]


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = [(7, "a b"), (3, "A B"), (3, "A B"), (None, "a b"), (None, "c"), (None, "c")]
    ids, texts = zip(*rows, (7, "other"), (8, None), (9, None))
    documents = make_corpus(spark, texts, ids, owner=list(range(9)), row=list(range(9)))
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (3, "A B"),
        (7, "other"),
        (8, None),
        (9, None),
        (None, "c"),
    ]
