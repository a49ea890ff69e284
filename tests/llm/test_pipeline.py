"""Tests that each corpus pipeline stage processes the full output of the previous stage."""

import base64
import textwrap
from random import Random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from orderloom.llm.tables import store
from tests.llm.support import collect_by_id, make_corpus, generate_prose
from tests.support import collect_tuples


def test_each_stage_removes_expected_content(spark, library):
    rng = Random(20)
    clean_texts = [generate_prose(rng, 200) for _ in range(40)]
    # Synthetic low-quality text, duplicates and a fake credential.
    junk_texts = [
        " ".join(f"{word}$$$" for word in generate_prose(rng, 80).split())
        for _ in range(6)
    ]
    footer = clean_texts[1].split("\n")[0]
    unique_text = generate_prose(rng, 100)
    password = "".join(rng.choices("0123456789abcdef", k=18))
    near_duplicate = "  ".join(clean_texts[2].split()[:-3])
    texts = [
        *clean_texts,
        *junk_texts,
        clean_texts[0],
        near_duplicate,
        f"{unique_text} password={password}\n{footer}",
        None,
    ]
    docs_df, outputs = make_corpus(spark, texts), []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, "unused"))
        outputs.append(docs_df)

    assert all(
        output.dtypes == make_corpus(spark, []).dtypes for output in outputs[:-1]
    )
    rows_by_stage = [collect_by_id(output) for output in outputs[:-1]]
    assert [sorted(rows)[40:] for rows in rows_by_stage] == [
        [46, 47, 48],
        [47, 48],
        [48],
        [48],
    ]
    expected_texts = dict(enumerate(clean_texts)) | {
        48: f"{unique_text} password=[REDACTED]"
    }
    assert {n: (row.text, row.n_chars) for n, row in rows_by_stage[-1].items()} == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    assert {
        n: np.frombuffer(row.token_ids, "<u4").tolist()
        for n, row in collect_by_id(docs_df).items()
    } == {
        doc_id: [*library.encode(text).ids, 0]
        for doc_id, text in expected_texts.items()
    }


def test_redacts_private_keys_after_line_dedup_removes_pem_markers(spark):
    rng = Random(22)
    # Fake keys: an RSA key prefix followed by random bytes.
    keys = [
        bytes.fromhex("308204a40201000282010100") + rng.randbytes(400) for _ in range(3)
    ]
    bodies = [textwrap.fill(base64.b64encode(key).decode(), 64) for key in keys]
    templates = [
        f"{generate_prose(rng, 30)}\n{{}}\n{generate_prose(rng, 30)}" for _ in keys
    ]
    pem_template = "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END RSA PRIVATE KEY-----"
    docs_df = make_corpus(
        spark,
        [
            template.format(pem_template.format(body))
            for template, body in zip(templates, bodies)
        ],
    )
    docs_df = store(corpus_pipeline.remove_repeated_lines(spark, docs_df, "unused"))
    rows_by_id = collect_by_id(corpus_pipeline.remove_secrets(spark, docs_df, "unused"))
    assert [rows_by_id[n].text for n in range(3)] == [
        template.format("[REDACTED]") for template in templates
    ]


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.keep_good_documents, [1, 1, 4, None]),
        (corpus_pipeline.remove_repeated_lines, [1, 1, 2, 3, 4, None]),
        (corpus_pipeline.remove_near_duplicates, [1, 2, 3, 4, None]),
        (corpus_pipeline.remove_secrets, [1, 1, 2, 3, 4, None]),
    ],
)
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, stage, ids):
    rng = Random(21)
    texts = [
        *[generate_prose(rng, 50)] * 2,
        None,
        "",
        generate_prose(rng, 50_000),
        generate_prose(rng, 50),
    ]
    extra_columns = {
        name: ["mine"] * 6 for name in ("row", "kept", "n_lines", "owner", "secrets")
    }
    nulls = pa.array([None] * 6, pa.string())
    docs_df = make_corpus(
        spark, texts, [1, 1, 2, 3, 4, None], lang=nulls, source=nulls, **extra_columns
    )
    result_df = store(stage(spark, docs_df, "unused"))
    assert result_df.dtypes == docs_df.dtypes
    assert collect_tuples(result_df, "doc_id") == [(doc_id,) for doc_id in ids]
    assert result_df.exceptAll(docs_df).isEmpty()


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    make_corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces_df.collect() == [] and "sequence_id" in pieces_df.columns
