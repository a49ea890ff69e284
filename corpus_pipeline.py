"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns and keep ``n_chars`` up to date. Edge cases are handled by
the underlying operators in ``orderloom.llm``, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.jaccard_join import drop_near_duplicates
from orderloom.llm.line_dedup import dedup_lines
from orderloom.llm.packing import pack_documents
from orderloom.llm.quality_classifier import classify_quality, fit_quality_classifier
from orderloom.llm.queries import default_tokenizer, read_documents, with_checksums
from orderloom.llm.secret_scan import redact_secrets, fit_baseline_classifier
from orderloom.llm.tables import store, workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    classified = classify_quality(_pack_row_struct(docs), fit_quality_classifier(docs))
    return _unpack_row_struct(classified.filter("kept"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose every line."""
    deduplicated = dedup_lines(_pack_row_struct(docs))
    return _unpack_row_struct(
        deduplicated.filter("n_removed_lines < greatest(n_lines, 1)")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return _unpack_row_struct(
        redact_secrets(
            _pack_row_struct(docs), fit_baseline_classifier(docs), path="row.source"
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 2048-token sequences, returning each chunk's ids and position."""
    return with_checksums(pack_documents(docs, default_tokenizer()))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``sf_dir``, materializing each as Parquet in ``spark.checkpoint.dir``."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, packing_stage = (stage for _, stage in STAGES)
    with workspace() as materialize:
        for stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return store(packing_stage(spark, docs, sf_dir))


def _pack_row_struct(docs: DataFrame) -> DataFrame:
    """Nest everything but the text in a ``row`` struct so operator outputs can't overwrite it."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unpack_row_struct(packed_df: DataFrame) -> DataFrame:
    rows = packed_df.select(F.col("row").withField("text", F.col("text")).alias("row"))
    return rows.select("row.*").withColumn("n_chars", F.length("text").cast("long"))
