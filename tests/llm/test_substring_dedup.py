"""Tests that substring deduplication removes all exact and near-duplicate passages and preserves other text."""

from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import substring_dedup, tables
from orderloom.llm.arrays import interval_coverage, mix64, counts_to_offsets
from orderloom.llm.compact_windows import compact_windows, find_wide_nodes
from orderloom.llm.passages import PassageMatchRule, verify_runs
from orderloom.llm.substring_dedup import dedup_substrings
from orderloom.llm.words import WordSpans
from orderloom.session import CHECKPOINT_SETTING
from tests.llm.support import collect_by_id, make_corpus, generate_words
from tests.support import LARGE_DATA_CONF, settings, collect_tuples


def cartesian_nodes(hashes, left, right, width):
    if right - left + 1 >= width:
        min_index = min(range(left, right + 1), key=hashes.__getitem__)
        yield from cartesian_nodes(hashes, left, min_index - 1, width)
        yield left, min_index, right
        yield from cartesian_nodes(hashes, min_index + 1, right, width)


def make_unique_words(prefix, count):
    return [f"{prefix}{i}" for i in range(count)]


@pytest.mark.parametrize("width", [1, 2, 7, 46])
def test_wide_nodes_match_top_of_cartesian_tree(width):
    hashes = [0, *Random(width).sample(range(1, 10**6), 300), 0]
    nodes = list(zip(*find_wide_nodes(np.array(hashes), width)))
    assert nodes == list(cartesian_nodes(hashes, 1, 300, width))


def test_each_run_maps_to_one_window_and_equal_runs_share_key():
    rng, sizes = Random(1), [0, 4, 5, 200, 60, 0]
    texts = [rng.choices(range(4), k=size) for size in sizes]
    tokens = mix64(np.array([token for text in texts for token in text]))
    windows = compact_windows(tokens, counts_to_offsets(sizes), 5, seed=0)
    keys = {}
    for text_index, size in enumerate(sizes):
        mask = windows.text == text_index
        assert all(
            interval_coverage(
                windows.first[mask], windows.last[mask] + 1, max(size - 4, 0)
            )
            == 1
        )
    for text, key, first, last in zip(*windows):
        for start in range(first, last + 1):
            assert (
                keys.setdefault(frozenset(texts[text][start : start + 5]), key) == key
            )


@pytest.mark.parametrize("large", [False, True])
def test_exact_dedup_matches_brute_force(spark, monkeypatch, large):
    # Use overlapping excerpts of one text so that most sources contain only part of a passage.
    rng, texts = Random(4), []
    base_words = make_unique_words("w", 400)
    for doc_id in range(150):
        starts = [rng.randrange(380) for _ in range(2)]
        first, second = (
            base_words[pos : pos + rng.randint(6, 11 + doc_id // 30)] for pos in starts
        )
        texts.append([*first, *make_unique_words(f"own{doc_id}-", 3), *second])
    if large:
        monkeypatch.setattr(tables, "BROADCAST_KEYS", 0)
        monkeypatch.setattr(substring_dedup, "PART_SHINGLES", 30)
    rule = PassageMatchRule(
        min_words=12, shingle_words=3, min_percent=100, hash_functions=3
    )
    with settings(spark, LARGE_DATA_CONF if large else {}):
        rows_by_id = collect_by_id(
            dedup_substrings(make_corpus(spark, map(" ".join, texts)), rule)
        )
    seen = set()
    for doc_id, text in enumerate(texts):
        runs = [tuple(text[pos : pos + 12]) for pos in range(len(text) - 11)]
        removed_positions = {
            pos + offset
            for pos, run in enumerate(runs)
            if run in seen
            for offset in range(12)
        }
        seen.update(runs)
        assert rows_by_id[doc_id].text.split() == [
            w for pos, w in enumerate(text) if pos not in removed_positions
        ]
        assert rows_by_id[doc_id].n_removed_words == len(removed_positions)
    assert sum(row.n_removed_words for row in rows_by_id.values()) > 100


def test_removes_near_duplicates_and_preserves_overlaps_below_threshold(spark):
    passage = make_unique_words("p", 150)
    variants = [
        passage,
        [*passage[:40], "swapped", *passage[41:80]],
        [*passage[:45], "inserted", *passage[45:90]],
        passage[100:],
        passage[101:],
        [word if pos % 20 else "edited" for pos, word in enumerate(passage)],
    ]
    texts = [
        [*make_unique_words(f"a{n}-", 9), *variant, *make_unique_words(f"z{n}-", 9)]
        for n, variant in enumerate(variants)
    ]
    rows_by_id = collect_by_id(
        dedup_substrings(make_corpus(spark, map(" ".join, texts)))
    )
    assert [rows_by_id[doc_id].passages for doc_id in range(6)] == [
        [],
        [(9, 89, 0)],
        [(9, 100, 0)],
        [(9, 59, 0)],
        [],
        [],
    ]


def edited(passage, pos, word):
    return [*passage[:pos], word, *passage[pos + 1 :]]


@pytest.mark.parametrize("large", [False, True])
def test_removes_near_duplicate_when_fragments_precede_source(
    spark, monkeypatch, large
):
    passage = make_unique_words("p", 80)
    fragments = [passage[:42], passage[38:]] * 20
    variants = [*fragments, passage, edited(passage, 40, "swapped")]
    texts = [
        [*make_unique_words(f"a{n}-", 60), *variant, *make_unique_words(f"z{n}-", 60)]
        for n, variant in enumerate(variants)
    ]
    if large:
        monkeypatch.setattr(tables, "BROADCAST_KEYS", 0)
    with settings(spark, LARGE_DATA_CONF if large else {}):
        rows_by_id = collect_by_id(
            dedup_substrings(make_corpus(spark, map(" ".join, texts)))
        )
    assert {n: row.passages for n, row in rows_by_id.items() if row.passages} == {
        41: [(60, 140, 40)]
    }


def test_removes_transitive_near_duplicates(spark):
    texts = [make_unique_words("p", 80)]
    for pos in (30, 48, 39):
        texts.append(edited(texts[-1], pos, f"swapped{pos}"))
    rows_by_id = collect_by_id(
        dedup_substrings(make_corpus(spark, map(" ".join, texts)))
    )
    assert [rows_by_id[doc_id].n_removed_words for doc_id in range(4)] == [
        0,
        80,
        80,
        80,
    ]


def test_only_required_checkpoints_remain_for_second_pass(spark, monkeypatch):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    original_completed = substring_dedup._completed
    initial_paths = set(checkpoint_dir.glob("*/rows"))
    captured_paths = set()

    def completed_spy(*args):
        captured_paths.update(checkpoint_dir.glob("*/rows"))
        return original_completed(*args)

    monkeypatch.setattr(substring_dedup, "_completed", completed_spy)
    # This many duplicates in a single task turns the passage's keys into hot keys.
    texts = [
        " ".join([f"own{doc_id}", *make_unique_words("p", 60)]) for doc_id in range(40)
    ]
    rows_by_id = collect_by_id(dedup_substrings(make_corpus(spark, texts).coalesce(1)))
    assert [rows_by_id[doc_id].passages for doc_id in range(40)] == [
        [],
        *[[(1, 61, 0)]] * 39,
    ]
    assert len(captured_paths - initial_paths) == 2


def test_removes_near_duplicate_when_source_repeats_prefix(spark):
    passage = make_unique_words("p", 60)
    texts = [
        [*passage[:15], *make_unique_words("between", 60), *passage],
        edited(passage, 30, "swapped"),
    ]
    rows_by_id = collect_by_id(
        dedup_substrings(make_corpus(spark, map(" ".join, texts)))
    )
    assert [rows_by_id[doc_id].passages for doc_id in range(2)] == [[], [(0, 60, 0)]]


@pytest.mark.parametrize("seed", range(5))
def test_verify_runs_matches_brute_force_alignment(seed):
    rng = Random(seed)
    rule = PassageMatchRule(min_words=8, shingle_words=1, min_percent=70)
    source = rng.choices(range(16), k=60)
    target = rng.choices(source, k=200)
    runs, source_runs = (
        [set(t[pos : pos + 8]) for pos in range(len(t) - 7)] for t in (target, source)
    )
    is_similar = [
        any(10 * len(a & b) >= 7 * len(a | b) for b in source_runs) for a in runs
    ]
    matches, _, _ = verify_runs(
        np.array(target), np.arange(len(runs)), np.array(source), rule
    )
    assert matches.tolist() == np.flatnonzero(is_similar).tolist()


@pytest.mark.parametrize("seed", range(5))
def test_batched_runs_are_compared_only_with_their_own_source(seed):
    rng = Random(seed)
    rule = PassageMatchRule(min_words=8, shingle_words=1, min_percent=70)
    hashes = [0, 2**31 - 1, 2**31, 2**32 - 1, *rng.sample(range(2**32), 12)]
    source_offsets = counts_to_offsets([rng.randint(8, 30) for _ in range(25)])
    text = rng.choices(hashes, k=source_offsets[-1])
    # Compare each source with the full text, including runs from other sources and across source boundaries.
    runs = [text[pos : pos + 8] for pos in range(len(text) - 7)]
    expected = []
    for start, end in zip(source_offsets, source_offsets[1:]):
        source_runs = list(map(set, runs[start : end - 7]))
        for run, run_set in zip(runs, map(set, runs)):
            covered = (
                sum(shingle in text[start:end] for shingle in run) >= rule.min_shared
            )
            expected.append(
                covered
                and any(
                    10 * len(run_set & b) >= 7 * len(run_set | b) for b in source_runs
                )
            )
    sources = np.array(text, np.uint32)
    target_offsets = counts_to_offsets([len(text)] * 25)
    starts = (target_offsets[:-1, None] + np.arange(len(runs))).ravel()
    matches, _, _ = verify_runs(
        np.tile(sources, 25), starts, sources, rule, (target_offsets, source_offsets)
    )
    assert matches.tolist() == np.flatnonzero(expected).tolist()


def test_short_sources_are_batched_into_bounded_chunks(monkeypatch):
    rule, chunk_sizes = PassageMatchRule(), []

    def verify_runs_spy(shingles, *args):
        chunk_sizes.append(len(shingles))
        return verify_runs(shingles, *args)

    def make_candidate_row(doc_id):
        text = " ".join(make_unique_words(f"p{doc_id}-", 54))
        shingles = WordSpans(pa.array([text])).ngrams(5)[0].astype(np.uint32).tobytes()
        target = {"doc": doc_id + 100, "version": 0}
        segment = {
            "target": target,
            "start": 3,
            "shingles": shingles,
            "unanimous": bytes(5),
        }
        return {"doc": doc_id, "text": text, "bundle": [segment]}

    monkeypatch.setattr(substring_dedup, "verify_runs", verify_runs_spy)
    batch = pa.RecordBatch.from_pylist(list(map(make_candidate_row, range(2000))))
    matches = pa.Table.from_batches(
        substring_dedup._verify_candidates(iter([batch]), rule)
    ).to_pylist()
    assert [tuple(row.values()) for row in matches] == [
        (doc_id + 100, 0, 3, 57, doc_id, None) for doc_id in range(2000)
    ]
    assert (
        len(chunk_sizes) == 2
        and max(chunk_sizes) <= substring_dedup._CHUNK_SHINGLES + 50
    )


def test_second_pass_receives_one_span_per_passage(spark, monkeypatch):
    original_completed = substring_dedup._completed
    captured_spans = []

    def completed_spy(spans_df, *args):
        captured_spans.extend(collect_tuples(spans_df, "doc", "start", "end", "source"))
        return original_completed(spans_df, *args)

    monkeypatch.setattr(substring_dedup, "_completed", completed_spy)
    # Every min-hash maps to a fragment, so each run of the duplicate is matched by its fingerprint.
    passage = make_unique_words("p", 80)
    variants = [*[passage[:42], passage[38:]] * 20, passage, passage]
    texts = [
        [*make_unique_words(f"a{n}-", 60), *variant, *make_unique_words(f"z{n}-", 60)]
        for n, variant in enumerate(variants)
    ]
    rows_by_id = collect_by_id(
        dedup_substrings(make_corpus(spark, map(" ".join, texts)))
    )
    assert {n: row.passages for n, row in rows_by_id.items() if row.passages} == {
        41: [(60, 140, 40)]
    }
    assert captured_spans == [(41, 60, 140, 40)]


def test_repeated_shingle_joins_once_per_document_pair(spark, monkeypatch):
    index_df = spark.range(300).selectExpr(
        "7L AS key", "id % 3 AS doc", "0L AS version", "id AS at"
    )
    probes_df = spark.range(1).selectExpr(
        "struct(1L AS doc, 5L AS version) AS target",
        "9L AS at",
        "array_repeat(7L, 100) AS keys",
    )
    original_join = type(index_df).join
    join_row_counts = []

    def join_spy(left, right, *args):
        joined_df = original_join(left, right, *args)
        if "key" in left.columns and "key" in right.columns:
            join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(type(index_df), "join", join_spy)
    assert collect_tuples(
        substring_dedup._find_candidate_pairs(probes_df, index_df)
    ) == [(0, 0, (1, 5), 9), (1, 0, (1, 5), 9)]
    assert join_row_counts == [3]


def test_handles_edge_case_rows(spark):
    passage = " ".join(make_unique_words("p", 60))
    long_text = " ".join(generate_words(Random(5), 100_000))
    rows = [
        (None, f"x\n{passage}\ty"),
        (1, f"{passage} {passage}"),
        (1, f"{passage} {passage}"),
        (2, None),
        (3, ""),
        (4, long_text),
        (5, long_text),
        (6, "la " * 5000),
        (7, "la " * 50),
    ]
    ids, texts = zip(*rows)
    result_df = dedup_substrings(make_corpus(spark, texts, ids))
    assert collect_tuples(
        result_df, "doc_id", "text", "n_words", "n_removed_words"
    ) == [
        (1, f"{passage} {passage}", 120, 0),
        (1, f"{passage} {passage}", 120, 0),
        (2, None, 0, 0),
        (3, "", 0, 0),
        (4, long_text, 100_000, 0),
        (5, "", 100_000, 100_000),
        (6, "la " * 5000, 5000, 0),
        (7, " ", 50, 50),
        (None, "x\n\ty", 62, 60),
    ]
