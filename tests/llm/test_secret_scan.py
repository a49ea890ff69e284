"""Tests that secret scanning redacts credentials and preserves similar-looking non-secrets.

All credentials here are fake and come from a seeded random generator.
"""

import string
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm.forest import fit_random_forest
from orderloom.llm.secret_examples import FINDINGS_SCHEMA, generate_synthetic_findings
from orderloom.llm.secret_scan import (
    build_corpus_dictionary,
    fit_secret_classifier,
    list_candidates,
    redact_secrets,
    fit_baseline_classifier,
)
from tests.llm.support import collect_by_id, make_corpus, generate_prose, generate_words

HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits


def random_string(rng, alphabet, length):
    return "".join(rng.choices(alphabet, k=length))


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_baseline_classifier(
        make_corpus(spark, [generate_prose(Random(15), 20_000)])
    )


def test_random_forest_learns_xor():
    features = np.random.default_rng(16).random((3000, 3))
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)
    forest = fit_random_forest(features[:2000], labels[:2000], trees=15)
    assert (
        np.mean((forest.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.97
    )


def test_classifier_is_accurate_on_held_out_findings(classifier):
    findings = generate_synthetic_findings(
        generate_words(Random(17), 500), count=2000, seed=99
    )
    predictions = (
        classifier.probabilities([finding[:-1] for finding in findings]) >= 0.5
    )
    assert np.mean(predictions == [finding[-1] for finding in findings]) >= 0.98


def test_redacts_credentials_and_preserves_non_secrets(spark, classifier):
    rng = Random(18)
    key_body = "Proc-Type: 4,ENCRYPTED\n\n" + "\n".join(
        random_string(rng, MIXED, 64) for _ in range(4)
    )
    secrets = [
        ("é {} after", "AKIA" + random_string(rng, string.ascii_uppercase, 16)),
        ('so token = "{}" and', random_string(rng, HEX, 40)),
        ("DB_PASSWORD={}\nnext", random_string(rng, HEX, 18)),
        ("see {}.", "ghp_" + random_string(rng, MIXED, 36)),
        ("postgres://app:{}@db.invalid/x", random_string(rng, MIXED, 12)),
        (
            "{}",
            f"-----BEGIN RSA PRIVATE KEY-----\n{key_body}\n-----END RSA PRIVATE KEY-----",
        ),
        (
            generate_prose(rng, 100_000) + ' "api_key": "{}"',
            random_string(rng, MIXED, 32),
        ),
    ]
    benign_texts = [
        f"fixed in commit {random_string(rng, HEX, 40)} today",
        f"order {random_string(rng, string.digits, 16)} was sent",
        'token = "<your_token_here>"',
        "password=${DB_PASSWORD}",
        "password=[REDACTED]",
        "the Kalomirenvasdorsha of kalo_miren_vasdor_2",
        "",
        None,
    ]
    texts = [template.format(value) for template, value in secrets] + benign_texts
    paths = [None, *["web"] * (len(texts) - 1)]
    rows_by_id = collect_by_id(
        redact_secrets(make_corpus(spark, texts, source=paths), classifier)
    )
    for doc_id, (template, value) in enumerate(secrets):
        (secret,) = rows_by_id[doc_id].secrets
        assert texts[doc_id][secret.start : secret.end] == value
        assert rows_by_id[doc_id].text == template.format("[REDACTED]")
    benign_rows = [rows_by_id[doc_id] for doc_id in range(len(secrets), len(texts))]
    assert [(row.text, row.n_secrets) for row in benign_rows] == [
        (text, 0) for text in benign_texts
    ]
    assert [row.n_candidates for row in benign_rows] == [1, 1, 1, 1, 1, 2, 0, 0]


def test_redacts_keys_without_pem_markers_and_preserves_certificates(spark, classifier):
    rng = Random(23)

    def make_pem_body(prefix, n_extra_lines, suffix=""):
        first_line = prefix + random_string(rng, MIXED, 64 - len(prefix))
        return (
            "\n".join(
                [
                    first_line,
                    *(
                        random_string(rng, MIXED + "+/", 64)
                        for _ in range(n_extra_lines)
                    ),
                ]
            )
            + suffix
        )

    private_keys = [
        make_pem_body("MIIEpAIBAA", 24, "\nAbc="),
        make_pem_body("MHcCAQEE", 1, "\nAb3d"),
        make_pem_body("MC4CAQAw", 0),
    ]
    public_bodies = [
        make_pem_body("MIIDdzCCAl", 12, "\nAb=="),
        make_pem_body("MIIBIjANBg", 5, "\nAQAB"),
    ]
    texts = [
        f"as follows\n{value}\nand so on" for value in private_keys + public_bodies
    ]
    rows_by_id = collect_by_id(redact_secrets(make_corpus(spark, texts), classifier))
    redacted = ["as follows\n[REDACTED]\nand so on"] * len(private_keys)
    assert [rows_by_id[n].text for n in range(len(texts))] == redacted + texts[
        len(private_keys) :
    ]


def test_classifier_trains_on_custom_labels(spark):
    rng = Random(19)
    texts = [f"secret={random_string(rng, HEX, 24)}" for _ in range(240)]
    docs_df = make_corpus(spark, texts, source=["prod/app.env", "tests/app.py"] * 120)
    candidates_df = list_candidates(docs_df.filter("doc_id < 200"))
    custom_classifier = fit_secret_classifier(
        candidates_df.withColumn("is_secret", F.col("doc_id") % 2 == 0), []
    )
    rows_by_id = collect_by_id(
        redact_secrets(docs_df.filter("doc_id >= 200"), custom_classifier)
    )
    assert [rows_by_id[doc_id].n_secrets for doc_id in range(200, 240)] == [1, 0] * 20
    with pytest.raises(ValueError, match="no labelled findings"):
        fit_secret_classifier(spark.createDataFrame([(None,) * 5], FINDINGS_SCHEMA), [])


def test_dictionary_contains_most_frequent_words(spark):
    docs_df = make_corpus(spark, ["Rare common a a a x1y", None, "COMMON also"])
    assert build_corpus_dictionary(docs_df, size=2) == ["common", "also"]
