"""Queries that run each operator with its production parameters on a data directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic) for a subset of the documents, and ``embeddings`` (vec_id,
embedding, label).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.bpe import Tokenizer, decode_tokens, encode_texts, load_tokenizer
from orderloom.llm.embedding_dedup import dedup_embeddings
from orderloom.llm.jaccard_join import jaccard_join
from orderloom.llm.language_id import fit_language_profiles, identify_languages
from orderloom.llm.line_dedup import dedup_lines
from orderloom.llm.packing import pack_documents
from orderloom.llm.quality_classifier import classify_quality, fit_quality_classifier
from orderloom.llm.quality_rules import apply_quality_rules, fit_log_ratios
from orderloom.llm.secret_scan import redact_secrets, fit_baseline_classifier
from orderloom.llm.substring_dedup import dedup_substrings
from orderloom.llm.tables import semi_join_keys
from orderloom.sources.datasets import table_path

TOKENIZER_FILE = "word_bpe_49k.json"

# DuckDB equivalent of run_jaccard_join. Compares all pairs that share a shingle.
JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER onward,
        lead(word, 2) OVER onward, lead(word, 3) OVER onward) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def default_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the word-level tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return load_tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed pieces so readers can verify their token ids."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line."""
    deduplicated = dedup_lines(read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed_lines")


def run_best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    pieces = pack_documents(read_documents(spark, data_dir), default_tokenizer())
    return with_checksums(pieces).drop("token_ids")


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    deduplicated = dedup_substrings(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "text", "n_words", "n_removed_words", "passages"
    )


def run_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = default_tokenizer()
    decoded = decode_tokens(
        encode_texts(read_documents(spark, data_dir), tokenizer), tokenizer
    )
    ids_string = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_string, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors that have the same label and a cosine similarity of at least 0.93."""
    return dedup_embeddings(spark.read.parquet(table_path(data_dir, "embeddings")))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and filter flags, with documents labelled good as the trusted set."""
    documents = read_documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    trusted_ids = labels.filter("quality = 1").select("doc_id")
    log_ratios = fit_log_ratios(
        semi_join_keys(documents, F.col("doc_id"), trusted_ids), documents
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = apply_quality_rules(documents, log_ratios)
    return scored.select("doc_id", *metric_columns, "base_failed", "kept", "log_ratio")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact the credentials in each text and report their positions."""
    documents = read_documents(spark, data_dir)
    redacted = redact_secrets(documents, fit_baseline_classifier(documents))
    return redacted.select("doc_id", "text", "n_candidates", "n_secrets", "secrets")


def run_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 85%."""
    return jaccard_join(
        read_documents(spark, data_dir), shingle_words=4, min_percent=85
    )


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the corpus and holding out the rest."""
    documents = read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        documents, fit_language_profiles(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def run_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train without labels and return each document's quality probability and ``kept`` flag."""
    documents = read_documents(spark, data_dir)
    classified = classify_quality(documents, fit_quality_classifier(documents))
    return classified.select("doc_id", "quality_score", "kept")
