"""Load raw text records into the sales table from CSV files or in scheduled increments.

Each load commits its new rows, rejected records and logs atomically. If it fails midway, readers
see none of them, and rerunning the load is enough to recover.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import DateParser, month_start, sales_month
from orderloom.functions.money import sum_amount
from orderloom.operators.cleaning import (
    to_order_lines,
    duplicate_lines,
    validate_records,
    number_columns,
    with_inferred_dates,
)
from orderloom.operators.joins import union_all
from orderloom.operators.measures import to_literal_columns, count_rows
from orderloom.operators.skew import spread_if_few
from orderloom.plans.publishing import publish_reports
from orderloom.plans.reports import table_profile
from orderloom.schema import (
    BUSINESS_COLUMNS,
    FIELDS,
    BUSINESS_KEY,
    SALES_TABLE,
    require_columns,
)
from orderloom.session import (
    materialize,
    run_concurrently,
    create_scratch_folder,
    temporary_table,
    temporary_tables,
)
from orderloom.sources.csv_archive import restore_to_scratch
from orderloom.sources.csv_files import check_files, read_csv_folder
from orderloom.sources.datasets import read_csv_archive, read_extract
from orderloom.sources.sales_table import (
    BacklogChange,
    LoadBounds,
    SalesChange,
    SalesTable,
    compute_load_bounds,
    create_scratch_copy,
)
from orderloom.sources.store import Store

# Quarantine and audit tables written alongside the sales table.
REJECTED_RECORDS_TABLE = "rejected_records"
DUPLICATE_LINES_TABLE = "duplicate_lines"
MALFORMED_LINES_TABLE = "malformed_lines"
FILE_LOG_TABLE = "file_log"
INFERRED_DATES_TABLE = "guessed_dates"
LOADED_DELIVERIES_TABLE = "loaded_deliveries"
RUN_LOG_TABLE = "run_log"

RUN_LOG_SCHEMA = """
    run_month date, files_read bigint, rows_read bigint, rows_clean bigint,
    rows_inserted bigint, rows_skipped bigint, total_rows_after bigint
"""
DELIVERY_KEY = ["file_name", "received_at"]
_LINEAGE_COLUMNS = ["row_id", "file_name", "line_no"]

log = logging.getLogger(__name__)


class LoadCounts(NamedTuple):
    """Row counts for a load: read, remaining after cleaning, and inserted."""

    rows_read: int
    rows_clean: int
    rows_inserted: int


class CleanedRecords(NamedTuple):
    """The result of cleaning a batch of records, independent of the target table's contents."""

    offered: DataFrame
    reach: LoadBounds
    duplicates: DataFrame
    rejected: DataFrame
    guessed_dates: DataFrame | None


class _LoadResult(NamedTuple):
    counts: LoadCounts
    added: DataFrame


class _IncrementalRun(NamedTuple):
    month: date
    files: int
    records: int
    first_row: int | None
    last_row: int | None


@contextmanager
def cleaned_once(
    records: DataFrame, other_dates: DateParser | None = None
) -> Iterator[CleanedRecords]:
    """Clean the records once for reuse across ``load_records`` attempts within the block."""
    with temporary_tables() as persist:
        cleaned = _split_by_outcome(
            persist(
                _to_validated_lines(records, _get_lineage_columns(records), other_dates)
            )
        )
        duplicates, rejected = run_concurrently(
            records.sparkSession,
            lambda: persist(cleaned.duplicates),
            lambda: persist(cleaned.rejected),
        )
        yield cleaned._replace(duplicates=duplicates, rejected=rejected)


def load_records(
    change: SalesChange,
    records: DataFrame | CleanedRecords,
    other_dates: DateParser | None = None,
) -> LoadCounts:
    """Clean the records, insert new order lines, and quarantine the rejects.

    Invalid records go to ``rejected_records`` in their raw form. Later records with the same key
    go to ``duplicate_lines`` as order lines, ready to be merged if they turn out to be corrections.
    Both tables include a ``reject_reason``. The records are read and parsed only once.

    Dates in an unsupported format fall back to ``other_dates``, such as ``lenient_date`` or the
    more permissive ``guess_date``. For valid records, ``guessed_dates`` logs how each was parsed.

    For a load that may be retried, get the records from ``cleaned_once`` and pass ``other_dates``
    to that function instead.
    """
    if isinstance(records, CleanedRecords):
        return _load_lines(change, records).counts
    with temporary_table(
        _to_validated_lines(records, _get_lineage_columns(records), other_dates)
    ) as lines:
        return _load_lines(change, _split_by_outcome(lines)).counts


def append_records(
    table: SalesTable,
    records: DataFrame,
    loaded_at: datetime | None = None,
    other_dates: DateParser | None = None,
) -> DataFrame:
    """Load records as ``load_records`` does, commit, and return the inserted lines as stored.

    Each line includes its source ``row_id``, the raw ``date_text``, and a ``date_guessed`` flag
    that is true if ``other_dates`` was needed to parse the date.
    """
    require_columns(records, FIELDS)
    with_date_text = records.withColumn("date_text", F.col("orderdate"))
    validated = _to_validated_lines(
        with_date_text, [*_get_lineage_columns(records), "date_text"], other_dates
    )
    is_inferred = F.isnotnull("guessed") if other_dates else F.lit(False)
    with table.change(loaded_at) as change:
        change.require_table()
        with temporary_table(
            validated.withColumn("date_guessed", is_inferred)
        ) as lines:
            return _load_lines(
                change, _split_by_outcome(lines, ["date_text", "date_guessed"])
            ).added


def append_csv(
    table: SalesTable,
    csv_folder: str,
    loaded_at: datetime | None = None,
    other_dates: DateParser | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Like ``ingest_csv``, but return the inserted lines as stored, with lineage columns.

    These are the source ``file_name`` and the ``line_no`` where the record starts.
    """
    with table.change(loaded_at) as change:
        change.require_table()
        audit_columns = ["file_name", "line_no"]
        return _load_csv(
            change, csv_folder, other_dates, multi_line, audit_columns
        ).added


def ingest_csv(
    spark: SparkSession,
    csv_folder: str,
    table_location: str,
    loaded_at: datetime | None = None,
    other_dates: DateParser | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Load a folder of CSV files and return one row with the load counts and table profile.

    ``file_log`` lists every file, with a reason if it was skipped. Lines that can't be split into
    fields go to ``malformed_lines``, and other rejects are quarantined as in ``load_records``.
    See ``load_records`` for ``other_dates`` and ``read_csv_folder`` for ``multi_line``.
    """
    table = SalesTable(spark, table_location)
    with table.change(loaded_at) as change:
        change.require_table()
        counts = _load_csv(change, csv_folder, other_dates, multi_line).counts
    profile = table_profile(change.read(SALES_TABLE)).drop(
        "countries", "covered_months"
    )
    return profile.select(*to_literal_columns(**counts._asdict()), "*")


def rebuild_from_csv(
    spark: SparkSession,
    csv_folder: str,
    table_location: str,
    report_folder: str,
    other_dates: DateParser | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Drop and recreate the table, load the CSV files, and publish the standard reports.

    The table keeps its layout and rules. Readers see the old version until the rebuild commits.
    """
    with SalesTable(spark, table_location).change() as change:
        change.clear()
        _load_csv(change, csv_folder, other_dates, multi_line)
    return publish_reports(spark, table_location, report_folder)


def _load_csv(
    change: SalesChange,
    folder: str,
    other_dates: DateParser | None,
    multi_line: bool,
    audit_columns: Sequence[str] = (),
) -> _LoadResult:
    """Load CSV files, parsing and validating in one pass so the input is materialized only once."""
    validate = partial(_to_validated_lines, other_dates=other_dates)
    with temporary_tables() as persist:
        delivery = read_csv_folder(change.spark, folder, multi_line, validate, persist)
        result, _, skipped_file_count = run_concurrently(
            change.spark,
            lambda: _load_lines(
                change, _split_by_outcome(delivery.records, audit_columns)
            ),
            lambda: change.set_aside(MALFORMED_LINES_TABLE, delivery.malformed),
            lambda: change.set_aside(FILE_LOG_TABLE, delivery.files)
            .filter("NOT loadable")
            .count(),
        )
    if skipped_file_count:
        log.warning(
            "%d file(s) weren't loaded; see %s", skipped_file_count, FILE_LOG_TABLE
        )
    return result


def _get_lineage_columns(rows: DataFrame) -> list[str]:
    return [name for name in _LINEAGE_COLUMNS if name in rows.columns]


def _to_validated_lines(
    records: DataFrame, carry: list[str], other_dates: DateParser | None
) -> DataFrame:
    """Validate records and convert them to order lines, passing through the ``carry`` columns.

    Invalid records keep their raw values in the ``rejected`` struct column.
    """
    require_columns(records, FIELDS)
    raw_columns = (f"`{name}`" for name in records.drop(*carry).columns)
    raw_record = F.struct(*raw_columns, "reject_reason", "failed_column")
    if other_dates:
        records, carry = with_inferred_dates(records, other_dates), [*carry, "guessed"]
        raw_record = raw_record.withField(
            "orderdate", F.coalesce("guessed.orderdate", "orderdate")
        )
    rejected = F.when(F.isnotnull("reject_reason"), raw_record)
    validated = validate_records(records).withColumn("rejected", rejected)
    return to_order_lines(validated, [*carry, "rejected"])


def _split_by_outcome(
    lines: DataFrame, audit_columns: Sequence[str] = ()
) -> CleanedRecords:
    """Split validated lines by target table. ``audit_columns`` are stored with inserted lines."""
    lineage_columns = _get_lineage_columns(lines)
    is_valid = F.isnull("rejected.reject_reason")
    valid = lines.filter(is_valid).select(*BUSINESS_COLUMNS, *lineage_columns)
    rejected = lines.filter(~is_valid).select(*lineage_columns, "rejected.*")
    candidates = lines.filter(is_valid).select(
        *BUSINESS_COLUMNS, "row_id", *audit_columns
    )
    inferred_dates = None
    if "guessed" in lines.columns:
        inferred = lines.filter(is_valid & F.isnotnull("guessed"))
        inferred_dates = inferred.select(
            *lineage_columns, *BUSINESS_KEY, "guessed.*", "order_date"
        )
    bounds = compute_load_bounds(candidates, "row_id")
    return CleanedRecords(
        candidates, bounds, duplicate_lines(valid), rejected, inferred_dates
    )


def _load_lines(change: SalesChange, cleaned: CleanedRecords) -> _LoadResult:
    inserted, duplicates, rejected = run_concurrently(
        change.spark,
        lambda: change.insert_new(cleaned.offered, ["row_id"], cleaned.reach),
        lambda: change.set_aside(DUPLICATE_LINES_TABLE, cleaned.duplicates),
        lambda: change.set_aside(REJECTED_RECORDS_TABLE, cleaned.rejected),
    )
    if cleaned.guessed_dates is not None:
        change.set_aside(INFERRED_DATES_TABLE, cleaned.guessed_dates)
    row_counts = count_rows(added=inserted, duplicates=duplicates, rejected=rejected)
    valid_count = cleaned.reach.span.rows
    counts = LoadCounts(
        valid_count + row_counts["rejected"],
        valid_count - row_counts["duplicates"],
        row_counts["added"],
    )
    log.info("%s: %d records read, %d clean, %d new", change.location, *counts)
    return _LoadResult(counts, inserted)


def load_increments(table: SalesTable, records: DataFrame) -> DataFrame:
    """Load pending deliveries in one run per month received, and return the run log.

    A delivery is identified by ``file_name`` and ``received_at``. Each run marks its deliveries as
    loaded in the same commit as their rows, so late-arriving ones are still loaded exactly once.
    """
    deliveries = records.groupBy(*DELIVERY_KEY).agg(
        F.count("*").alias("records"),
        F.min("row_id").alias("first_row"),
        F.max("row_id").alias("last_row"),
    )
    loaded = table.store.snapshot().read_or_empty(
        LOADED_DELIVERIES_TABLE, like=deliveries
    )
    pending = materialize(deliveries.join(loaded, DELIVERY_KEY, "left_anti"))
    monthly_stats = pending.groupBy(month_start(F.col("received_at").cast("date"))).agg(
        F.count_distinct("file_name"),
        F.sum("records"),
        F.min("first_row"),
        F.max("last_row"),
    )
    if pending_runs := sorted(_IncrementalRun(*row) for row in monthly_stats.collect()):
        _load_runs(table, records, pending.drop("first_row", "last_row"), pending_runs)
    empty_run_log = table.spark.createDataFrame([], RUN_LOG_SCHEMA)
    run_log = table.store.snapshot().read_or_empty(RUN_LOG_TABLE, like=empty_run_log)
    return run_log.orderBy("total_rows_after", "run_month")


def _load_runs(
    table: SalesTable,
    records: DataFrame,
    pending: DataFrame,
    runs: list[_IncrementalRun],
) -> None:
    """Commit the runs sequentially, sharing one row count and key lookup of the existing data."""
    previous_change = BacklogChange(table)
    existing_keys = None
    total_rows = previous_change.read(SALES_TABLE).count()
    received_at = F.col("received_at")
    with temporary_tables() as persist:
        # A shared key lookup costs an extra pass over the records but replaces one lookup per run.
        if total_rows * (len(runs) - 1) > sum(run.records for run in runs):
            existing_keys = previous_change.keys_of(
                _select_order_numbers(_filter_records_for_runs(records, pending, runs)),
                persist,
            )
        for run in runs:
            in_month = (received_at >= run.month) & (
                received_at < F.add_months(F.lit(run.month), 1)
            )
            run_deliveries = pending.filter(in_month)
            new_records = _filter_records_for_runs(
                records.filter(in_month), run_deliveries, [run]
            )
            new_records = spread_if_few(
                new_records, run.records, F.shiftright("row_id", 10)
            )
            with BacklogChange(table, existing_keys) as change:
                if change.version != previous_change.version:
                    # Recount because another job has committed in the meantime.
                    total_rows = change.read(SALES_TABLE).count()
                counts, _ = run_concurrently(
                    table.spark,
                    partial(load_records, change, new_records),
                    partial(change.append, LOADED_DELIVERIES_TABLE, run_deliveries),
                )
                total_rows += counts.rows_inserted
                _log_run(change, run, counts, total_rows)
            previous_change = change


def _filter_records_for_runs(
    records: DataFrame, deliveries: DataFrame, runs: list[_IncrementalRun]
) -> DataFrame:
    """Return the records that belong to the given runs' deliveries."""
    # Filter on row_id for data skipping: Spark can't push TIMESTAMP_NTZ filters down to Parquet.
    bounds = [
        row_id
        for run in runs
        for row_id in (run.first_row, run.last_row)
        if row_id is not None
    ]
    in_range = F.col("row_id").between(
        min(bounds, default=None), max(bounds, default=None)
    )
    return records.filter(in_range | F.isnull("row_id")).join(
        deliveries, DELIVERY_KEY, "left_semi"
    )


def _select_order_numbers(records: DataFrame) -> DataFrame:
    require_columns(records, FIELDS)
    return records.select(number_columns()["order_number"].alias("order_number"))


def _log_run(
    change: SalesChange, run: _IncrementalRun, counts: LoadCounts, total_rows: int
) -> None:
    metrics = to_literal_columns(
        files_read=run.files,
        **counts._asdict(),
        rows_skipped=counts.rows_clean - counts.rows_inserted,
        total_rows_after=total_rows,
    )
    one_row = change.spark.range(1, numPartitions=1)
    change.append(
        RUN_LOG_TABLE, one_row.select(F.lit(run.month).alias("run_month"), *metrics)
    )


def load_audit(sales: DataFrame, previous_max_id: int) -> DataFrame:
    """Return monthly revenue and counts of rows, new rows, distinct keys and distinct ids.

    New rows have an id above ``previous_max_id``. There are no duplicate keys or ids in a month
    if both distinct counts equal its row count.
    """
    by_month = sales.groupBy(sales_month())
    # Aggregate separately to avoid shuffling all the other metrics with every key and id.
    metrics = union_all(
        by_month.agg(
            F.count("*").alias("total_rows"),
            F.count_if(F.col("id") > previous_max_id).alias("new_rows"),
            sum_amount("total_amount").alias("total_revenue"),
        ),
        by_month.agg(F.count_distinct(*BUSINESS_KEY).alias("distinct_keys")),
        by_month.agg(F.count_distinct("id").alias("distinct_ids")),
    )
    metric_names = [
        "total_rows",
        "new_rows",
        "distinct_keys",
        "distinct_ids",
        "total_revenue",
    ]
    return metrics.groupBy("sales_month").agg(
        *(F.max(name).alias(name) for name in metric_names)
    )


def run_read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source CSVs into the twelve required text fields, quarantining malformed lines."""
    delivery = read_csv_folder(spark, restore_to_scratch(spark, data_dir))
    Store.scratch(spark).publish(MALFORMED_LINES_TABLE, delivery.malformed)
    return delivery.records.drop("row_id", "line_no")


def run_check_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each source CSV file is loadable and how much of it is malformed."""
    return check_files(read_csv_archive(spark, data_dir))


def run_ingest_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source CSV files into a copy of the table and report its statistics."""
    csv_folder, table = run_concurrently(
        spark,
        lambda: restore_to_scratch(spark, data_dir),
        lambda: create_scratch_copy(spark, data_dir),
    )
    return ingest_csv(spark, csv_folder, table.store.location)


def run_rebuild_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new table from only the source CSV files and publish its reports."""
    csv_folder = restore_to_scratch(spark, data_dir)
    return rebuild_from_csv(
        spark, csv_folder, create_scratch_folder(spark), create_scratch_folder(spark)
    )


def run_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw records into a copy of the table month by month and report each run."""
    return load_increments(
        create_scratch_copy(spark, data_dir), read_extract(spark, data_dir)
    )


def run_resume_interrupted_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between write and commit, rerun the load twice, and audit the table."""
    table = create_scratch_copy(spark, data_dir)
    records = read_extract(spark, data_dir)
    previous_max_id = table.last_id()
    with cleaned_once(records) as cleaned:
        with suppress(InterruptedError), table.change() as change:
            load_records(change, cleaned)
            raise InterruptedError(
                "the rows are written, but the load stops before its commit"
            )
        for _ in range(2):
            with table.change() as change:
                load_records(change, cleaned)
    return load_audit(table.read(), previous_max_id)
