"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document, and a label model turns the votes into soft
labels for training a linear scorer on hashed features. Only the scorer is used for inference.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import mix64
from orderloom.llm.tables import with_struct_fields
from orderloom.llm.tasks import (
    Batches,
    to_binary_array,
    to_list_array,
    map_blocks,
    apply_text_udf,
    to_struct_array,
)
from orderloom.llm.weak_labels import (
    CAPITALS,
    LABELLING_FUNCTIONS,
    LETTERS,
    LabellingFunction,
    LabelModel,
    apply_labelling_functions,
    fit_label_model,
)
from orderloom.llm.words import WordSpans, byte_lookup_table

# Maps each byte to its shape: A for uppercase, a for other letters, 0 for digits, otherwise itself.
_CHAR_SHAPES = np.select(
    [CAPITALS, LETTERS, byte_lookup_table(string.digits.encode())],
    list(b"Aa0"),
    np.arange(256),
)
# Smoothing term added to the word count when normalizing features, so short texts weigh less.
_LENGTH_PRIOR = 5


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression on hashed features, with the label model used to train it."""

    weights: np.ndarray
    bias: float
    label_model: LabelModel


def fit_quality_classifier(
    documents: DataFrame,
    labellers: tuple[LabellingFunction, ...] = LABELLING_FUNCTIONS,
    buckets: int = 1 << 13,
    max_examples: int = 10_000,
) -> QualityClassifier:
    """Train a quality classifier on the ``text`` of unlabelled documents.

    The label model is fitted on the votes for all documents, aggregated into counts of at most
    3^labellers patterns. The scorer is fitted on at most ``max_examples`` distinct texts, sampled
    by text hash so the result doesn't depend on partitioning. With no training examples, it scores
    every text 0.5.
    """
    texts = documents.select(F.col("text").cast("string")).dropna()
    votes = apply_text_udf(
        partial(_compute_vote_lists, labellers=labellers), "array<tinyint>"
    )
    patterns = texts.select(votes.alias("votes")).groupBy("votes").count().toArrow()
    counts = patterns["count"].to_numpy()
    label_model = fit_label_model(
        _flatten_to_numpy(patterns["votes"]).reshape(-1, len(labellers)), counts
    )

    sample_key = F.xxhash64("text") / 2.0**64 + 0.5
    sampled_texts = texts.withColumn("draw", sample_key).filter(
        sample_key <= max_examples / max(int(counts.sum()), 1)
    )
    build_examples = partial(
        _build_training_examples, labellers=labellers, buckets=buckets
    )
    schema = "draw double, votes array<tinyint>, entries binary"
    examples = (
        map_blocks(sampled_texts, build_examples, schema)
        .dropDuplicates(["draw"])
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    labels = label_model.posterior(
        _flatten_to_numpy(examples["votes"]).reshape(-1, len(labellers))
    )
    return QualityClassifier(*_fit_scorer(examples, labels, buckets), label_model)


def classify_quality(
    documents: DataFrame, classifier: QualityClassifier, min_score: float = 0.5
) -> DataFrame:
    """Add ``quality_score`` (the probability of high quality) and ``kept``, without a shuffle.

    Text that is null or has no words scores 0. The ``min_score`` threshold is inclusive.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(classifier)
    score = apply_text_udf(
        lambda texts: _score_texts(texts, broadcast_model.value), "quality_score double"
    )
    return with_struct_fields(documents, score).withColumn(
        "kept", F.col("quality_score") >= min_score
    )


def _hash_features(words: WordSpans, buckets: int) -> np.ndarray:
    """Return bucket indices for spelling, shape and preceding context, with one column per word."""
    positions = (words.starts, np.maximum(words.ends - 2, words.starts), words.ends - 1)
    first, second_last, last = (_CHAR_SHAPES[words.data[pos]] for pos in positions)
    doc_word_hashes = mix64(words.hashes, words.owners)
    context = first.copy()
    context[1:] |= (words.owners[1:] == words.owners[:-1]) * last[:-1] << 8
    for lag in (1, 2):
        context[lag:] |= (doc_word_hashes[lag:] == doc_word_hashes[:-lag]) << (16 + lag)
    hashes = (
        words.hashes,
        mix64(first | second_last << 8 | last << 16, 1),
        mix64(context, 2),
    )
    return (np.stack(hashes) % buckets).astype(np.int64)


def _compute_vote_lists(
    texts: pa.Array, labellers: tuple[LabellingFunction, ...]
) -> pa.ListArray:
    votes = apply_labelling_functions(WordSpans(texts), labellers)
    return to_list_array(votes.ravel(), np.arange(len(votes) + 1) * len(labellers))


def _build_training_examples(
    blocks: Batches, labellers: tuple[LabellingFunction, ...], buckets: int
) -> Batches:
    for block in blocks:
        words = WordSpans(block["text"])
        flat_idx = _hash_features(words, buckets) + words.owners * buckets
        flat_idx, counts = np.unique(flat_idx, return_counts=True)
        doc_idx, features = np.divmod(flat_idx, buckets)
        frequencies = counts / (words.counts[doc_idx] + _LENGTH_PRIOR)
        entries = np.asarray(
            np.rec.fromarrays([features, frequencies], _feature_dtype(buckets))
        )
        offsets = np.searchsorted(doc_idx, np.arange(len(block) + 1))
        columns = [
            block["draw"],
            _compute_vote_lists(block["text"], labellers),
            to_binary_array(entries, offsets),
        ]
        yield pa.record_batch(columns, ["draw", "votes", "entries"])


def _feature_dtype(buckets: int) -> np.dtype:
    """Return the dtype of one sparse feature entry, typically four bytes."""
    return np.dtype(
        [("feature", np.min_scalar_type(buckets - 1)), ("share", np.float16)]
    )


def _fit_scorer(
    examples: pa.Table,
    labels: np.ndarray,
    buckets: int,
    steps: int = 1500,
    batch_size: int = 64,
) -> tuple[np.ndarray, float]:
    """Minimise cross-entropy against the soft labels using mini-batch SGD with momentum."""
    sparse_rows = [
        np.frombuffer(entries.as_buffer(), _feature_dtype(buckets))
        for entries in examples["entries"]
    ]
    # The last coefficient is the bias. Its feature value of 1 is far above any normalized
    # frequency, so it gets a lower learning rate.
    coefficients = np.zeros(buckets + 1)
    velocity = np.zeros(buckets + 1)
    learning_rates = np.append(np.full(buckets, 4.0), 0.5)
    rng = np.random.default_rng(0)
    for step in range(steps if len(labels) else 0):
        batch_idx = rng.integers(len(labels), size=batch_size)
        batch = [sparse_rows[i] for i in batch_idx]
        rows = np.repeat(np.arange(batch_size), [len(entries) for entries in batch])
        columns = np.concatenate(
            [entries["feature"] for entries in batch], dtype=np.int64
        )
        values = np.concatenate(
            [entries["share"] for entries in batch], dtype=np.float64
        )
        margins = (
            np.bincount(rows, coefficients[columns] * values, batch_size)
            + coefficients[-1]
        )
        errors = (_sigmoid(margins) - labels[batch_idx]) / batch_size
        gradient = np.append(
            np.bincount(columns, errors[rows] * values, buckets), errors.sum()
        )
        velocity = 0.9 * velocity + gradient
        coefficients -= (1 - step / steps) * learning_rates * velocity
    return coefficients[:-1], float(coefficients[-1])


def _score_texts(texts: pa.Array, classifier: QualityClassifier) -> pa.StructArray:
    words = WordSpans(texts)
    word_scores = classifier.weights[
        _hash_features(words, len(classifier.weights))
    ].sum(axis=0)
    margins = np.bincount(words.owners, word_scores, len(texts)) / (
        words.counts + _LENGTH_PRIOR
    )
    return to_struct_array(
        quality_score=(words.counts > 0) * _sigmoid(margins + classifier.bias)
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()
