"""Tests for quality metrics and for the accuracy of the quality rules and classifier."""

import re
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from orderloom.llm.quality_classifier import classify_quality, fit_quality_classifier
from orderloom.llm.quality_rules import apply_quality_rules, fit_log_ratios
from orderloom.llm.weak_labels import ABSTAIN, fit_label_model
from tests.llm.support import collect_by_id, make_corpus, generate_prose, generate_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def generate_corrupted_text(rng):
    """Generate synthetic text with a randomly chosen type of corruption."""
    words = generate_words(rng, 60)
    return rng.choice(
        [
            " ".join(word + rng.choice("#$&") * 3 for word in words),
            " ".join(f"{word.upper()}!!" for word in words),
            " | ".join(words),
            " ".join(word for word in words[:12] for _ in range(6)),
        ]
    )


def generate_mixed_texts(seed):
    """Generate prose samples in which every sixth text is corrupted."""
    rng = Random(seed)
    return [
        generate_corrupted_text(rng) if doc_id % 6 == 0 else generate_prose(rng, 120)
        for doc_id in range(480)
    ]


def compute_quality_metrics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_quality_metrics_match_brute_force(spark):
    rng = Random(7)
    parts = [
        "a ",
        "a ",
        "b\n",
        "\n",
        "é😀#\t",
        "<\r\n",
        " ",
        "\x1c\x0b",
        "\x00",
        "word" * 7,
    ]
    texts = ["".join(rng.choices(parts[: 2 + n % 9], k=n)) for n in range(150)]
    words_at_threshold = [
        *"abcdefghi",
        "x",
        *"abcdefghi",
        *(f"w{n}" for n in range(41)),
    ]
    texts += [
        None,
        " ".join(words_at_threshold),
        " ".join(words_at_threshold[:-1]),
        generate_prose(rng, 100_000),
    ]
    scored_df = apply_quality_rules(make_corpus(spark, texts), np.zeros(16))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    for doc_id, row in collect_by_id(scored_df).items():
        assert tuple(row[name] for name in metric_columns) == compute_quality_metrics(
            texts[doc_id] or ""
        )
        assert row.kept != row.base_failed


def test_log_ratio_matches_multinomial_likelihood_ratio(spark):
    def extract_ngrams(*texts):
        return [
            ngram
            for text in texts
            for ngram in (*text.split(), *pairwise(text.split()))
        ]

    texts = ["a b a c", "c c d", "d d d d a"]
    target_counts = Counter(extract_ngrams(texts[0]))
    raw_counts = Counter(extract_ngrams(*texts))
    scale = target_counts.total() / raw_counts.total()
    log_ratios = fit_log_ratios(
        make_corpus(spark, texts[:1]), make_corpus(spark, texts), smoothing=1
    )
    for doc_id, row in collect_by_id(
        apply_quality_rules(make_corpus(spark, texts), log_ratios)
    ).items():
        ngram_ratios = [
            (target_counts[g] + 1) / ((raw_counts[g] - 1) * scale + 1)
            for g in extract_ngrams(texts[doc_id])
        ]
        assert row.log_ratio == pytest.approx(np.log(ngram_ratios).mean())
    assert not fit_log_ratios(
        make_corpus(spark, [None]), make_corpus(spark, texts)
    ).any()


def compute_accuracy(scored_df):
    return np.mean(
        [
            row.kept == (doc_id % 6 > 0)
            for doc_id, row in collect_by_id(scored_df).items()
        ]
    )


def test_log_ratio_generalizes_beyond_trusted_documents(spark):
    docs_df = make_corpus(spark, generate_mixed_texts(8))
    log_ratios = fit_log_ratios(
        docs_df.filter("doc_id % 6 > 0 AND doc_id < 300"), docs_df
    )
    assert (
        compute_accuracy(
            apply_quality_rules(docs_df.filter("doc_id >= 300"), log_ratios)
        )
        >= 0.95
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(9)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    true_labels = (rng.random((50_000, 1)) < 0.7).astype(int)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, 1 - true_labels)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.priors == pytest.approx([0.3, 0.7], abs=0.02)


def test_classifier_is_accurate_on_held_out_documents(spark):
    train_df = make_corpus(spark, generate_mixed_texts(10))
    classifier = fit_quality_classifier(train_df, max_examples=300)
    assert (
        compute_accuracy(
            classify_quality(make_corpus(spark, generate_mixed_texts(11)), classifier)
        )
        >= 0.99
    )
    refit_classifier = fit_quality_classifier(train_df.repartition(5), max_examples=300)
    assert refit_classifier.weights == pytest.approx(classifier.weights)


def test_classifier_rejects_only_blank_texts_in_clean_corpus(spark):
    rng = Random(12)
    texts = [
        None,
        "",
        " \n",
        *(generate_prose(rng, rng.randint(10, 200)) for _ in range(200)),
    ]
    docs_df = make_corpus(spark, texts)
    classified_df = classify_quality(docs_df, fit_quality_classifier(docs_df))
    rejected = collect_by_id(classified_df.filter("NOT kept"))
    assert {doc_id: row.quality_score for doc_id, row in rejected.items()} == {
        0: 0,
        1: 0,
        2: 0,
    }
