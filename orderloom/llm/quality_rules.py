"""Quality filtering with heuristic metrics and a likelihood ratio between trusted and raw text.

The ratio is the importance weight of Xie et al., "Data Selection for Language Models via
Importance Resampling" (2023), normalized by length and thresholded instead of used for sampling.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    interval_coverage,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    repeated,
    segment_sums,
)
from orderloom.llm.tables import with_struct_fields
from orderloom.llm.tasks import Batches, map_blocks, apply_text_udf, to_struct_array
from orderloom.llm.words import WordSpans, byte_lookup_table

SYMBOLS = byte_lookup_table(b"#*$%&|<>")
REPEAT_WINDOW = 8
NGRAM_ORDERS = (1, 2)

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    log_ratio double
"""


def fit_log_ratios(
    trusted_df: DataFrame,
    raw_df: DataFrame,
    buckets: int = 1 << 17,
    smoothing: float = 8.0,
) -> np.ndarray:
    """Return ``log P(trusted) - log P(raw)`` for each hash bucket of unigrams and bigrams.

    Both multinomials are estimated without sampling. Raw counts are leave-one-out, because the
    texts to be scored are part of the raw corpus and must not be penalized for their rare words.
    The counts are then scaled to the trusted total, and ``smoothing`` is added to both sides. If
    either corpus has no words, all ratios are zero.
    """
    trusted_counts = _collect_bucket_counts(trusted_df, buckets)
    raw_counts = _collect_bucket_counts(raw_df, buckets)
    if not trusted_counts.any() or not raw_counts.any():
        return np.zeros(buckets)
    expected_counts = np.maximum(raw_counts - 1, 0) * (
        trusted_counts.sum() / raw_counts.sum()
    )
    return np.log(trusted_counts + smoothing) - np.log(expected_counts + smoothing)


def apply_quality_rules(
    documents: DataFrame,
    log_ratios: np.ndarray,
    min_log_ratio: float = -0.1,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add quality metrics and filter flags to every document, without a shuffle:

    - ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, those in ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line of the text;
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text;
    - ``log_ratio``: the mean of ``log_ratios`` over the text's unigrams and bigrams;
    - ``base_failed``: too few words, or too many of them repeated;
    - ``kept``: not ``base_failed``, and ``log_ratio`` is at least ``min_log_ratio``.

    All metrics and the ratio are zero for a null or empty text. Thresholds are inclusive.
    """
    broadcast_ratios = documents.sparkSession.sparkContext.broadcast(log_ratios)
    metrics = apply_text_udf(
        lambda texts: _compute_metrics(texts, broadcast_ratios.value), _METRICS_SCHEMA
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    return (
        with_struct_fields(documents, metrics)
        .withColumn("base_failed", (n_words < min_words) | is_repetitive)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio)
        )
    )


def _collect_bucket_counts(documents: DataFrame, buckets: int) -> np.ndarray:
    texts = documents.select(F.col("text").cast("string"))
    bucket_counts = (
        map_blocks(
            texts, partial(_count_partition, buckets=buckets), "bucket long, n long"
        )
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(
        bucket_counts["bucket"].to_numpy(), bucket_counts["n"].to_numpy(), buckets
    )


def _count_partition(blocks: Batches, buckets: int) -> Batches:
    counts = np.zeros(buckets, np.int64)
    for block in blocks:
        counts += np.bincount(
            _hash_ngrams(WordSpans(block["text"]), buckets)[0], minlength=buckets
        )
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonempty_buckets, "n": counts[nonempty_buckets]})


def _hash_ngrams(words: WordSpans, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and the text index of every n-gram."""
    hashes, offsets = zip(*(words.ngrams(order) for order in NGRAM_ORDERS))
    text_indices = np.concatenate(
        [offsets_to_parent_indices(bounds) for bounds in offsets]
    )
    return (np.concatenate(hashes) % buckets).astype(np.int64), text_indices


def _compute_metrics(texts: pa.Array, log_ratios: np.ndarray) -> pa.StructArray:
    words = WordSpans(texts)
    bucket_ids, text_indices = _hash_ngrams(words, len(log_ratios))
    log_ratio_sums = np.bincount(text_indices, log_ratios[bucket_ids], len(texts))
    is_char_start = (words.data & 0xC0) != 0x80
    return to_struct_array(
        n_words=words.counts,
        word_chars=words.count_bytes(words.in_word & is_char_start),
        n_symbols=words.count_bytes(SYMBOLS[words.data]),
        n_dup_lines=[
            _count_duplicate_lines(text) for text in texts.cast(pa.binary()).to_pylist()
        ],
        n_repeat_words=_count_repeated_words(words),
        log_ratio=log_ratio_sums
        / np.maximum(np.bincount(text_indices, minlength=len(texts)), 1),
    )


def _count_duplicate_lines(text: bytes | None) -> int:
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    ngram_hashes, offsets = words.ngrams(REPEAT_WINDOW)
    ngram_starts = concat_ranges(words.offsets[:-1], np.diff(offsets))
    starts = ngram_starts[
        repeated(mix64(ngram_hashes, offsets_to_parent_indices(offsets)))
    ]
    return segment_sums(
        interval_coverage(starts, starts + REPEAT_WINDOW, len(words.starts)) > 0,
        words.offsets,
    )
