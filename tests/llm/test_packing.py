"""Tests that packing places each token exactly once in near-full sequences with no gaps."""

import math
from random import Random

import numpy as np
import pytest

from orderloom.llm.packing import assemble_sequences, best_two_fit, pack_documents
from orderloom.llm.tables import store
from tests.llm.support import collect_by_id, make_corpus, generate_prose
from tests.support import settings, collect_tuples


def pack_lengths(lengths, capacity):
    return [
        [lengths[item] for item in items] for items in best_two_fit(lengths, capacity)
    ]


def test_best_two_fit_swaps_shortest_item_for_pair():
    # Greedy packing alone would produce three bins: 5 + 4, 4 + 3 + 2 and 2.
    assert pack_lengths([5, 4, 4, 3, 2, 2], 10) == [[5, 3, 2], [4, 4, 2]]
    assert pack_lengths([6, 3, 2], 10) == [[6, 3], [2]]
    assert pack_lengths([9, 5, 5], 10) == [[9], [5, 5]]
    assert pack_lengths([], 10) == []


@pytest.mark.parametrize("seed", range(5))
def test_bins_contain_each_item_once_and_are_nearly_full(seed):
    rng = Random(seed)
    lengths = [min(math.ceil(rng.lognormvariate(6, 1)), 2048) for _ in range(3000)]
    bins = best_two_fit(lengths, 2048)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert max(map(sum, pack_lengths(lengths, 2048))) <= 2048
    assert len(bins) <= 1.005 * sum(lengths) / 2048


def test_documents_round_trip_through_packed_sequences(spark, tokenizer, library):
    rng = Random(3)
    texts = [None, "", "a " * 63, "a " * 64, generate_prose(rng, 20_000)]
    texts += [generate_prose(rng, rng.randint(10, 90)) for _ in range(60)]
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "3000"}):
        pieces_df = store(
            pack_documents(make_corpus(spark, texts), tokenizer, 64, pool_bytes=5000)
        )
    sequences = collect_by_id(assemble_sequences(pieces_df), "sequence_id")
    tokens = {
        sequence_id: np.frombuffer(row.token_ids, "<u4")
        for sequence_id, row in sequences.items()
    }
    restored = [[] for _ in texts]
    for piece in pieces_df.sort("doc_id", "piece").collect():
        assert piece.start == len(restored[piece.doc_id]) == 64 * piece.piece
        restored[piece.doc_id].extend(
            tokens[piece.sequence_id][piece.offset :][: piece.length]
        )
    assert restored == [[*library.encode(text or "").ids, 0] for text in texts]
    assert max(map(len, tokens.values())) == 64
    assert (
        sum(map(len, tokens.values()))
        == sum(map(len, restored))
        > 0.99 * 64 * len(tokens)
    )


def test_packs_duplicate_rows_and_null_ids(spark, tokenizer):
    pieces_df = pack_documents(
        make_corpus(spark, ["a a", "a a", "a"], [1, 1, None]), tokenizer
    )
    assert collect_tuples(pieces_df, "doc_id", "length", "offset") == [
        (1, 3, 0),
        (1, 3, 3),
        (None, 2, 6),
    ]
