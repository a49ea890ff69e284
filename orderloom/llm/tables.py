"""Helpers for materializing intermediate tables and joining small results back to documents.

Operators work on hashes and positions, and use these joins to retrieve the text. Documents are
identified by ``DOCUMENT_KEY``, a composite of the id and a hash of the text, which disambiguates
rows with duplicate or null ids.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.session import Materializer, materialize, temporary_tables

DOCUMENT_KEY = ["doc", "version"]
# Maximum number of 64-bit keys to broadcast to avoid a shuffle (about 150 MB as a hash table).
BROADCAST_KEYS = 4_000_000

_MAX_DOC_ID = 2**63 - 1
_ROW_OVERHEAD = 64
# Randomized to avoid collisions with input column names.
_TEMP_STRUCT_COLUMN = f"_{uuid.uuid4().hex}"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTING_LOCK = Lock()
_SAVED_SETTINGS: list[str] = []


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared scratch space for the lifetime of the application."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows)


@contextmanager
def workspace() -> Iterator[Materializer]:
    """Yield a materializer like ``store`` whose tables are deleted when the context exits."""
    with temporary_tables() as write:

        def materialize_temp(rows: DataFrame) -> DataFrame:
            with _shuffle_cleanup_enabled(rows.sparkSession):
                return write(rows)

        yield materialize_temp


def select_key_and_text(documents: DataFrame) -> DataFrame:
    """Select the document key columns and ``text``."""
    return documents.select(
        *_document_key_columns(), F.col("text").cast("string").alias("text")
    )


def text_bytes(documents: DataFrame) -> int:
    """Estimate the total size of all rows in bytes, which operators use to choose a group count."""
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(
        _ROW_OVERHEAD
    ).cast("long")
    return documents.agg(F.sum(row_bytes)).first()[0] or 0


def semi_join_keys(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys``.

    ``keys`` must have a single 64-bit column and should be cheap to count. It is broadcast if it
    has at most ``BROADCAST_KEYS`` rows; otherwise both sides are shuffled.
    """
    return rows.join(
        _with_join_hint(keys), key == F.col(_TEMP_STRUCT_COLUMN), "left_semi"
    )


def flag_matching_keys(
    rows: DataFrame, key: Column, keys: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, indicating whether ``key`` is in ``keys``, which must be distinct."""
    joined = rows.join(_with_join_hint(keys), key == F.col(_TEMP_STRUCT_COLUMN), "left")
    return joined.withColumn(flag_column, F.isnotnull(_TEMP_STRUCT_COLUMN)).drop(
        _TEMP_STRUCT_COLUMN
    )


def anti_join_keys(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in ``keys``, the complement of ``semi_join_keys``."""
    return rows.join(
        _with_join_hint(keys), key == F.col(_TEMP_STRUCT_COLUMN), "left_anti"
    )


def texts_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return one row with the key and text of each document in the materialized ``wanted``."""
    key = F.xxhash64(*DOCUMENT_KEY)
    return semi_join_keys(
        select_key_and_text(documents), key, wanted.select(key)
    ).dropDuplicates(DOCUMENT_KEY)


def with_struct_fields(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing any columns with the same names."""
    with_struct = rows.withColumn(_TEMP_STRUCT_COLUMN, struct_column)
    names = with_struct.schema[_TEMP_STRUCT_COLUMN].dataType.names
    return with_struct.withColumns(
        {name: F.col(_TEMP_STRUCT_COLUMN)[name] for name in names}
    ).drop(_TEMP_STRUCT_COLUMN)


def apply_decisions(
    documents: DataFrame, decisions: DataFrame, build_result: Callable[[Column], Column]
) -> DataFrame:
    """Left-join ``decisions`` to ``documents`` and add the fields of ``build_result(decision)``.

    ``decisions`` must have at most one row per document key. ``build_result`` receives that row as
    a struct, or null if there is no match.
    """
    decision = F.col(_TEMP_STRUCT_COLUMN)
    join_conditions = [
        column == decision[name]
        for column, name in zip(_document_key_columns(), DOCUMENT_KEY)
    ]
    joined = documents.join(
        decisions.select(F.struct("*").alias(_TEMP_STRUCT_COLUMN)),
        join_conditions,
        "left",
    )
    return with_struct_fields(joined, build_result(decision))


def _with_join_hint(keys: DataFrame) -> DataFrame:
    keys = keys.toDF(_TEMP_STRUCT_COLUMN)
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys.hint("merge")


def _document_key_columns() -> list[Column]:
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    return [doc.alias("doc"), F.xxhash64(F.col("text").cast("string")).alias("version")]


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, since a written table no longer needs the files."""
    with _SETTING_LOCK:
        _SAVED_SETTINGS.append(spark.conf.get(_CLEANUP_SETTING))
        spark.conf.set(_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        # With concurrent threads, the last one to exit restores the original value.
        with _SETTING_LOCK:
            spark.conf.set(_CLEANUP_SETTING, _SAVED_SETTINGS.pop())
