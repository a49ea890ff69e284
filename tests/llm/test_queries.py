"""Tests for the built-in jobs on the generated corpus, checked against SQL, labels and the reference tokenizer."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from orderloom.llm import queries
from orderloom.llm.__main__ import main
from tests.llm.support import collect_by_id
from tests.support import assert_same_table


@pytest.fixture(scope="module")
def folder(data_dirs):
    return data_dirs["sf0.01"]


def read_rows_by_doc_id(folder, table):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    }


def test_jaccard_join_matches_reference_sql(spark, folder):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
    expected = connection.sql(queries.JACCARD_GROUPS_SQL).to_arrow_table()
    assert_same_table(queries.run_jaccard_join(spark, folder).toArrow(), expected)


def test_digests_and_checksums_match_reference_tokenizer(spark, folder, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    tokens_by_doc = {
        n: library.encode(row["text"]).ids
        for n, row in read_rows_by_doc_id(folder, "documents").items()
    }
    assert collect_by_id(queries.run_bpe_round_trip(spark, folder)) == {
        n: (
            n,
            len(token_ids),
            sha256_hex(" ".join(map(str, token_ids))),
            sha256_hex(library.decode(token_ids, False)),
        )
        for n, token_ids in tokens_by_doc.items()
    }
    pieces = queries.run_best_fit_packing(spark, folder).collect()
    for piece in pieces:
        token_ids = np.array([*tokens_by_doc[piece.doc_id], 0], "<u4")[piece.start :][
            :2048
        ]
        assert (piece.length, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids),
        )
    total_tokens = sum(len(token_ids) + 1 for token_ids in tokens_by_doc.values())
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) <= total_tokens / 2048 + 2


@pytest.mark.parametrize(
    "job", [queries.run_quality_rules, queries.run_quality_classifier]
)
def test_quality_predictions_match_labels(spark, folder, job):
    predictions = collect_by_id(job(spark, folder))
    documents = read_rows_by_doc_id(folder, "documents")
    predictions_by_label = {0: [], 1: []}
    for doc_id, label in read_rows_by_doc_id(folder, "labels").items():
        if len(documents[doc_id]["text"].split()) >= 20:
            predictions_by_label[label["quality"]].append(predictions[doc_id].kept)
    assert (
        np.mean(predictions_by_label[1]) >= 0.99
        and np.mean(predictions_by_label[0]) <= 0.1
    )


def test_language_id_is_accurate_on_held_out_documents(spark, folder):
    predictions = collect_by_id(queries.run_language_id(spark, folder))
    documents = read_rows_by_doc_id(folder, "documents")
    held_out_ids = [
        doc_id for doc_id in documents if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert sorted(
        doc_id for doc_id, row in predictions.items() if row.held_out
    ) == sorted(held_out_ids)
    assert (
        np.mean(
            [predictions[n].lang_pred == documents[n]["lang"] for n in held_out_ids]
        )
        >= 0.98
    )


def test_cli_writes_job_output(spark, folder, tmp_path):
    main(["embedding_dedup", folder, str(tmp_path / "result")])
    output_table, input_table = map(
        pq.read_table, (tmp_path / "result", f"{folder}/embeddings.parquet")
    )
    assert sorted(output_table["vec_id"].to_pylist()) == sorted(
        input_table["vec_id"].to_pylist()
    )
