"""Tests for language identification by out-of-place distance, including held-out accuracy."""

import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from orderloom.llm.language_id import fit_language_profiles, identify_languages
from tests.llm.support import collect_by_id, make_corpus, generate_prose
from tests.support import collect_tuples

# Synthetic languages that share most of their letters.
SYLLABLES = {
    "aa": ["ta", "ne", "ri", "so", "lu", "an"],
    "bb": ["at", "en", "ir", "os", "ul", "an"],
    "cc": ["té", "nö", "ri", "os", "жи", "an"],
}


def generate_samples(seed, count):
    rng = Random(seed)
    languages = rng.choices(list(SYLLABLES), k=count)
    return [
        generate_prose(rng, 20, SYLLABLES[language]) for language in languages
    ], languages


def profile(text, size):
    padded_words = (f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower()))
    counts = Counter(
        word[pos : pos + n]
        for word in padded_words
        for n in (1, 2, 3)
        for pos in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_nearest_profile_classifies_held_out_texts_correctly(spark):
    texts, languages = generate_samples(13, 60)
    profiles = fit_language_profiles(
        make_corpus(spark, texts, lang=languages), profile_size=70
    )
    expected_profiles = {
        language: profile(
            " ".join(
                text for text, label in zip(texts, languages) if label == language
            ),
            70,
        )
        for language in SYLLABLES
    }
    texts, languages = generate_samples(14, 60)
    for doc_id, row in collect_by_id(
        identify_languages(make_corpus(spark, texts), profiles, 40)
    ).items():
        doc_profile = profile(texts[doc_id], 40)
        distance, nearest_language = min(
            (
                sum(
                    (
                        abs(lang_profile.index(ngram) - rank)
                        if ngram in lang_profile
                        else 70
                    )
                    for rank, ngram in enumerate(doc_profile)
                ),
                language,
            )
            for language, lang_profile in expected_profiles.items()
        )
        assert row.lang_pred == nearest_language == languages[doc_id]
        assert row.score == pytest.approx(1 - distance / (70 * len(doc_profile)))


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    training_df = make_corpus(
        spark, ["ab", "ab", "zz", None, "1"], lang=["y", "x", None, "v", "w"]
    )
    profiles = fit_language_profiles(training_df)
    predictions_df = identify_languages(
        make_corpus(spark, [None, "", "12 ?! ́", "AB", "zz"]), profiles
    )
    assert collect_tuples(predictions_df, "doc_id", "lang_pred", "score") == [
        *((doc_id, "und", 0) for doc_id in range(3)),
        (3, "x", 1),
        (4, "x", 0),
    ]
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_profiles(training_df, max_languages=1)


def test_predicts_undetermined_without_training_labels(spark):
    unlabelled_df = make_corpus(spark, ["ab"], lang=pa.array([None], pa.string()))
    predictions_df = identify_languages(
        unlabelled_df, fit_language_profiles(unlabelled_df)
    )
    assert collect_tuples(predictions_df, "lang_pred", "score") == [("und", 0)]
