"""Streaming line counts and revenue by current status, updated as corrections arrive."""

from collections.abc import Iterator
from decimal import Decimal
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.money import cents, sum_or_zero
from orderloom.operators.validation import filter_valid_rows
from orderloom.schema import BUSINESS_KEY
from orderloom.sources.datasets import read_sales, read_staged
from orderloom.sources.store import Store, Transaction
from orderloom.streaming.runner import read_inbox, replay, start_job
from orderloom.streaming.state import with_line_state

STATUS_TOTALS = "status_totals"
_STORED_VERSIONS = "stored_versions"
_DELTAS_SCHEMA = "status string, total_lines long, total_units long, cents long"


def start_status_totals(
    staged: DataFrame, sales: DataFrame, output: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``status_totals``, seeded from ``sales`` on the first run.

    A line's current version is its valid staged row with the highest ``stage_id``, regardless of
    arrival order. Existing sales lines are loaded into the state once, with the lowest precedence.
    Each trigger adds the new current versions to the totals and retracts those they supersede.
    """
    if _STORED_VERSIONS not in output.snapshot():
        stored_df = sales.withColumn("stage_id", F.lit(None).cast("bigint"))
        output.publish(_STORED_VERSIONS, _to_line_versions(stored_df))
    incoming_df = _to_line_versions(filter_valid_rows(staged))
    snapshot = output.snapshot()
    (folder,) = snapshot.folders(_STORED_VERSIONS)
    versions_df = incoming_df.union(
        read_inbox(output.spark, snapshot.path(folder), incoming_df.schema, None)
    )
    deltas_df = with_line_state(
        versions_df, _get_latest_versions, _upsert_versions, _DELTAS_SCHEMA
    )
    return start_job(STATUS_TOTALS, deltas_df, output.begin, _apply_deltas, every)


def _to_line_versions(df: DataFrame) -> DataFrame:
    return df.select(
        *BUSINESS_KEY,
        F.isnotnull("stage_id").alias("is_staged"),
        F.zeroifnull("stage_id").alias("stage_id"),
        "status",
        F.zeroifnull("quantity").alias("units"),
        F.zeroifnull(cents("total_amount")).alias("cents"),
    )


def _get_latest_versions(versions: pd.DataFrame) -> pd.DataFrame:
    return versions.sort_values(["is_staged", "stage_id"]).drop_duplicates(
        BUSINESS_KEY, keep="last"
    )


def _upsert_versions(current: dict, versions: Iterator[tuple]) -> Iterator[tuple]:
    for order, line, is_staged, stage_id, status, units, amount in versions:
        precedence = (is_staged, stage_id)
        existing = current.get((order, line))
        if existing:
            old_precedence, old_status, old_units, old_amount = existing
            if precedence <= old_precedence:
                continue
            yield old_status, -1, -old_units, -old_amount
        current[order, line] = precedence, status, units, amount
        yield status, 1, units, amount


def _apply_deltas(change: Transaction, moves: DataFrame) -> None:
    moves = moves.withColumn("total_revenue", F.col("cents") * Decimal("0.01")).drop(
        "cents"
    )
    totals_df = change.read_or_empty(STATUS_TOTALS, like=moves)
    change.replace(STATUS_TOTALS, _sum_by_status(totals_df.unionByName(moves)))


def _sum_by_status(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("status")
        .agg(
            F.sum("total_lines").alias("total_lines"),
            F.zeroifnull(F.sum("total_units")).alias("total_units"),
            sum_or_zero("total_revenue").alias("total_revenue"),
        )
        .where("total_lines > 0")
    )


def run_stream_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged corrections and return the totals by current status."""
    sales = read_sales(spark, data_dir)
    output = Store.scratch(spark)
    start_query = partial(start_status_totals, sales=sales, output=output)
    replay(read_staged(spark, data_dir), "stage_id", start_query)
    return output.read(STATUS_TOTALS)
