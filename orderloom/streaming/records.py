"""Streaming ingestion and data quality monitoring for raw text records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.money import percentage
from orderloom.operators.cleaning import validate_records, rule_violation_counts
from orderloom.plans.ingest import load_records
from orderloom.schema import BUSINESS_COLUMNS, FIELDS, SALES_TABLE
from orderloom.sources.datasets import read_extract
from orderloom.sources.sales_table import SalesChange, SalesTable, create_scratch_copy
from orderloom.sources.store import Store, Transaction
from orderloom.streaming.runner import (
    select_folders_to_compact,
    compact_small_folders,
    replay,
    start_job,
)

REJECT_RATES = "reject_rates"


def start_ingest(
    records: DataFrame, table: SalesTable, every: str | None = None
) -> StreamingQuery:
    """Start a query that cleans, deduplicates and loads records, storing rejects with reasons.

    Records are deduplicated against the table itself, so the query is stateless and other loads
    may run between its triggers. Each trigger reads the keys of the affected order buckets.
    """
    table.change().require_table()
    return start_job(
        "ingest", records, partial(table.change, fresh=True), _load_increment, every
    )


def _load_increment(change: SalesChange, records: DataFrame) -> None:
    load_records(change, records)
    change.rewrite(
        [
            folder
            for partition in change.partitions()
            for folder in select_folders_to_compact(change, partition)
        ]
    )
    for name in change.names():
        if name != SALES_TABLE:
            compact_small_folders(change, name)


def start_reject_rates(
    records: DataFrame, output: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``reject_rates``: violations per rule, by date received."""
    rates = (
        validate_records(records)
        .groupBy(F.col("received_at").cast("date").alias("received_date"))
        .agg(
            F.count("*").alias("total_rows"),
            *rule_violation_counts(),
            percentage(F.count("reject_reason"), F.count("*")).alias(
                "invalid_percentage"
            ),
        )
    )

    def write_rates(change: Transaction, daily_rates: DataFrame) -> None:
        change.replace(REJECT_RATES, daily_rates)

    return start_job(REJECT_RATES, rates, output.begin, write_rates, every, "complete")


def run_stream_ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw records into a copy of the sales table and return the inserted lines."""
    table = create_scratch_copy(spark, data_dir)
    last_stored_id = table.last_id()
    replay(
        read_extract(spark, data_dir),
        "row_id",
        lambda records: start_ingest(records, table),
    )
    return table.read().filter(F.col("id") > last_stored_id).select(*BUSINESS_COLUMNS)


def run_stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw records and return daily violation counts for each cleaning rule."""
    output = Store.scratch(spark)
    records = read_extract(spark, data_dir).select("row_id", "received_at", *FIELDS)
    replay(records, "row_id", lambda stream: start_reject_rates(stream, output))
    return output.read(REJECT_RATES)
