"""Vectorized tokenization of text blocks into word offsets and hashes, without per-word objects.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. A null text has no words.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_true_runs,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data = texts.buffers()
    start = np.frombuffer(offsets_buffer, np.int32)[texts.offset]
    return np.frombuffer(data, np.uint8, offsets[-1], start), offsets


class WordSpans:
    """Word boundaries for a block of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has words ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.text_offsets = to_byte_buffer(terminated)
        self.in_word = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        self.starts, self.ends = find_true_runs(self.in_word)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_parent_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        remaining_bytes = lengths[word_indices] - chunk_offsets
        chunks = (
            uint64_view[self.starts[word_indices] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        np.add.at(hashes, word_indices, mix64(chunks, remaining_bytes))
        return hashes

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes of ``data`` selected by ``mask`` for each text."""
        return np.add.reduceat(mask, self.text_offsets[:-1], dtype=np.int64)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's word n-grams, in order, and their per-text offsets."""
        counts = np.maximum(self.counts - n + 1, 0)
        return ngram_hashes(self.hashes, n)[
            concat_ranges(self.offsets[:-1], counts)
        ], counts_to_offsets(counts)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` consecutive hashes."""
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count].copy()
    for step in range(1, n):
        combined *= GOLDEN_GAMMA
        combined += hashes[step : step + count]
    return mix64(combined, n)
