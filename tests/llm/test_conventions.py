"""Contract tests for all document operators: empty input, edge cases and column name collisions."""

import pyarrow as pa
import pytest

from orderloom.llm.bpe import decode_tokens, encode_texts
from orderloom.llm.jaccard_join import jaccard_join
from orderloom.llm.language_id import fit_language_profiles, identify_languages
from orderloom.llm.line_dedup import dedup_lines
from orderloom.llm.packing import pack_documents
from orderloom.llm.quality_classifier import classify_quality, fit_quality_classifier
from orderloom.llm.quality_rules import apply_quality_rules, fit_log_ratios
from orderloom.llm.queries import default_tokenizer
from orderloom.llm.secret_scan import redact_secrets, fit_baseline_classifier
from orderloom.llm.substring_dedup import dedup_substrings
from tests.llm.support import make_corpus
from tests.support import collect_tuples

COLUMN_PRESERVING_OPERATORS = {
    "lines": dedup_lines,
    "substrings": dedup_substrings,
    "bpe": lambda df: decode_tokens(
        encode_texts(df, default_tokenizer()), default_tokenizer()
    ),
    "rules": lambda df: apply_quality_rules(df, fit_log_ratios(df, df)),
    "secrets": lambda df: redact_secrets(df, fit_baseline_classifier(df)),
    "languages": lambda df: identify_languages(df, fit_language_profiles(df)),
    "classifier": lambda df: classify_quality(df, fit_quality_classifier(df)),
}
OPERATORS = COLUMN_PRESERVING_OPERATORS | {
    "jaccard": jaccard_join,
    "packing": lambda df: pack_documents(df, default_tokenizer()),
}
INTERNAL_NAMES = [
    "doc",
    "version",
    "id",
    "owner",
    "key",
    "line",
    "spans",
    "paths",
    "draw",
    "a.b",
]


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_input_edge_cases_and_column_collisions(spark, name):
    empty_df = make_corpus(spark, [])
    empty_result_df = OPERATORS[name](empty_df)
    assert empty_result_df.collect() == []

    added_columns = [
        column for column in empty_result_df.columns if column not in empty_df.columns
    ]
    colliding_columns = {
        column: ["mine"] * 5 for column in (*added_columns, *INTERNAL_NAMES)
    }
    null_columns = {
        column: pa.array([None] * 5, pa.string()) for column in ("lang", "source")
    }
    texts = ["Some words.", "Some words.", None, "", "No id."]
    ids = [1, 1, 2, 3, None]
    result_df = OPERATORS[name](
        make_corpus(spark, texts, ids, **null_columns, **colliding_columns)
    )
    rows = result_df.sort(result_df.doc_id.asc_nulls_last()).collect()
    assert [row.doc_id for row in rows] == ids
    assert (
        result_df.select(added_columns).dtypes
        == empty_result_df.select(added_columns).dtypes
    )
    if name in COLUMN_PRESERVING_OPERATORS:
        assert rows[0] == rows[1]
        passthrough_values = collect_tuples(
            result_df, *(f"`{column}`" for column in INTERNAL_NAMES)
        )
        assert set(passthrough_values) == {("mine",) * len(INTERNAL_NAMES)}
