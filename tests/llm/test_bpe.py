"""Tests that the automaton accepts exactly the BPE encodings and matches the tokenizers library."""

import json
import os
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.arrays import counts_to_offsets
from orderloom.llm.bpe import Tokenizer, decode_tokens, encode_texts
from orderloom.llm.bpe_automaton import TokenAutomaton
from tests.llm.support import collect_by_id, make_corpus, generate_prose

EDGE_CASE_TEXTS = [
    "",
    " \t\r\n",
    "It's THEY'LL o'clock ''s 12345 ½ ²",
    "ΟΔΟΣ İstanbul ǅ ẞ é ́ Å 한국어 가 漢字 😀😀😀",
    "a b c\u0085d\x1ce\x00f​g h",
    "<|endoftext|>a<|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext| word</w>",
    "a" * 1001 + " " + "!" * 333 + " " + "ab" * 77,
]


def apply_merges_sequentially(word, n_symbols, merges):
    for merged_id, pair in enumerate(merges, n_symbols):
        pos = 0
        while pos < len(word):
            word = (
                (*word[:pos], merged_id, *word[pos + 2 :])
                if word[pos : pos + 2] == pair
                else word
            )
            pos += 1
    return word


@pytest.mark.parametrize("seed", range(40))
def test_automaton_matches_sequential_bpe_for_random_merges(seed):
    rng = Random(seed)
    vocab = [(0,), (1,)]
    merges = []
    while len(merges) < 9:
        left, right = (rng.randrange(len(vocab)) for _ in range(2))
        if (token := vocab[left] + vocab[right]) not in vocab and len(token) < 7:
            vocab.append(token)
            merges.append((left, right))
    automaton = TokenAutomaton(2, merges)
    words = [word for size in range(9) for word in product((0, 1), repeat=size)]
    symbols = np.array([symbol for word in words for symbol in word])
    ids, offsets = automaton.encode(
        symbols, counts_to_offsets([len(word) for word in words])
    )
    encoded = [tuple(token_ids) for token_ids in np.split(ids, offsets[1:-1])]
    assert encoded == [apply_merges_sequentially(word, 2, merges) for word in words]
    for token_pair in product(range(len(vocab)), repeat=2):
        word = vocab[token_pair[0]] + vocab[token_pair[1]]
        assert automaton.accepts(token_pair) == (
            apply_merges_sequentially(word, 2, merges) == token_pair
        )


def assert_matches_library(texts, tokenizer, library):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_unicode_encoding_matches_library(tokenizer, library):
    code_points = [*range(0x2100), *range(0xE000, 0x1F700, 37)]
    texts = [f"A{chr(cp)}b {chr(cp) * 2}. '{chr(cp)} 1{chr(cp)}" for cp in code_points]
    assert_matches_library(texts, tokenizer, library)


@settings(max_examples=200)
@given(texts=st.lists(st.text() | st.text("aAeé's .!1\n<|>"), min_size=1))
def test_arbitrary_text_encoding_matches_library(tokenizer, library, texts):
    assert_matches_library(texts, tokenizer, library)


@pytest.mark.parametrize("n_words", [1, 15, 16, 17, 60])
def test_encoding_matches_library_for_skewed_word_lengths(tokenizer, library, n_words):
    rng = Random(n_words)
    sizes = [50_000, *(rng.randint(1, 300) for _ in range(n_words - 1))]
    words = ["".join(rng.choices("aeinorstu漢é", k=size)) for size in sizes]
    assert_matches_library(words, tokenizer, library)


def test_document_encoding_and_decoding_match_library(spark, tokenizer, library):
    texts = [None, *EDGE_CASE_TEXTS, generate_prose(Random(2), 50_000)]
    actual = collect_by_id(
        decode_tokens(encode_texts(make_corpus(spark, texts), tokenizer), tokenizer)
    )
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert actual[doc_id].token_ids == ids
        assert actual[doc_id].decoded == library.decode(ids, skip_special_tokens=False)


def test_decoding_skips_invalid_token_ids(spark, tokenizer):
    rows = [(0, None), (1, []), (2, [518, None, -1, 10**6, 0])]
    actual = collect_by_id(
        decode_tokens(spark.createDataFrame(rows, ["doc_id", "token_ids"]), tokenizer)
    )
    assert [actual[doc_id].decoded for doc_id in range(3)] == ["", "", "the</w> !"]


def test_rejects_unsupported_tokenizer():
    definition = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes()
    )
    with pytest.raises(ValueError, match="word ends"):
        Tokenizer(definition)
