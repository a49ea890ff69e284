"""Command-line interface: ``python -m orderloom COMMAND ...``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.dates import guess_date, lenient_date
from orderloom.jobs import discover_jobs
from orderloom.operators.cleaning import with_inferred_dates
from orderloom.plans import (
    audits,
    feeds,
    ingest,
    layout,
    marts,
    publishing,
    reports,
    staged_loads,
)
from orderloom.plans.drift import feed_drift
from orderloom.plans.star_schema import ReferentialIntegrityError, load_star, read_star
from orderloom.schema import SALES_TABLE, MissingColumnsError
from orderloom.session import build_session
from orderloom.sources.csv_files import read_csv_folder
from orderloom.sources.datasets import RECORD_SCHEMA
from orderloom.sources.sales_table import LOOKUP_COLUMNS, SalesTable
from orderloom.sources.store import ConcurrentChangeError, Store
from orderloom.streaming.records import start_ingest
from orderloom.streaming.runner import read_inbox

STAGED_LOADS = {
    "append": staged_loads.append_ignore_conflicts,
    "upsert": staged_loads.upsert_corrections,
    "batches": staged_loads.load_batches,
}
MARTS = {
    marts.ORDERS_TABLE: marts.build_order_mart,
    marts.CUSTOMERS_TABLE: marts.build_customer_mart,
}
DATE_OPTIONS = {
    "--lenient-dates": (
        lenient_date,
        "also read dates such as 'February 4, 2003' or 04.02.2003",
    ),
    "--guess-dates": (guess_date, "guess at any date-like text, day serials included"),
}
OUTPUT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
}
# Errors reported to the user as a message, without a traceback.
USER_ERRORS = (
    OSError,
    MissingColumnsError,
    ConcurrentChangeError,
    ReferentialIntegrityError,
    AnalysisException,
)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _create(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drop the sales table if it exists, create it, and list its columns."""
    if args.from_parquet:
        return SalesTable.from_parquet(spark, args.table, args.from_parquet).describe()
    return SalesTable.create(spark, args.table, args.by_month).describe()


def _check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report whether each CSV file can be loaded and how many of its lines are malformed."""
    return read_csv_folder(spark, args.csv, args.multi_line).files.orderBy(
        "loadable", "file_name"
    )


def _preview(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the CSV records that each cleaning rule would remove, without loading them."""
    records = read_csv_folder(spark, args.csv, args.multi_line).records
    if args.other_dates:
        records = with_inferred_dates(records, args.other_dates)
    return feeds.cleaning_summary(records)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean CSV files, append their new order lines to the table, and show its statistics."""
    return ingest.ingest_csv(
        spark,
        args.csv,
        args.table,
        other_dates=args.other_dates,
        multi_line=args.multi_line,
    )


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Recreate the table, load CSV files into it, and publish the reports."""
    return ingest.rebuild_from_csv(
        spark, args.csv, args.table, args.reports, args.other_dates, args.multi_line
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the seven standard reports."""
    return publishing.publish_reports(spark, args.table, args.reports)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the stored monthly trend, recomputing only the months that changed."""
    table = SalesTable(spark, args.table)
    return publishing.refresh_monthly_trend(table, Store(spark, args.reports))


def _mart(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build a data mart with one row per order or per customer."""
    return MARTS[args.name](
        SalesTable(spark, args.table).read(), Store(spark, args.reports)
    )


def _star(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build a star schema from the table, or append missing order lines to an existing one."""
    star_store = Store(spark, args.star)
    load_star(star_store, SalesTable(spark, args.table).read())
    return read_star(star_store.snapshot())


def _drift(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Measure drift between raw records in Parquet files and the table, without loading them."""
    report = feed_drift(
        spark.read.parquet(args.records), SalesTable(spark, args.table).read()
    )
    return report.orderBy("received_month", "column_name")


def _load_staged(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load typed rows from Parquet files."""
    return STAGED_LOADS[args.mode](
        SalesTable(spark, args.table), spark.read.parquet(args.staged)
    )


def _load_records(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally load raw records from Parquet files, skipping those already loaded."""
    return ingest.load_increments(
        SalesTable(spark, args.table), spark.read.parquet(args.records)
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stream raw records from Parquet files as they arrive in a directory."""
    table = SalesTable(spark, args.table)
    start_ingest(
        read_inbox(spark, args.inbox, RECORD_SCHEMA), table, args.every
    ).awaitTermination()
    return reports.table_profile(table.read())


def _partition(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Partition the table by order month."""
    sort_by = LOOKUP_COLUMNS if args.for_lookups else []
    return layout.partition_by_month(SalesTable(spark, args.table), sort_by)


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact the small files left by repeated loads."""
    with SalesTable(spark, args.table).change() as transaction:
        transaction.compact()
    return _profile(spark, args)


def _profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the table's statistics."""
    return reports.table_profile(SalesTable(spark, args.table).read())


def _lookup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show order lines filtered by date range, product line, country and status."""
    sales = SalesTable(spark, args.table).read(args.start, args.end)
    return reports.sales_slice(
        sales,
        product_lines=args.product_line,
        countries=args.country,
        statuses=args.status,
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query with the table registered as raw_sales."""
    SalesTable(spark, args.table).read().createOrReplaceTempView(SALES_TABLE)
    return spark.sql(args.query)


def _changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the order lines inserted, updated or deleted by the most recent commits."""
    store = Store(spark, args.table)
    latest = store.snapshot()
    return audits.table_changes(
        store.snapshot(max(latest.version - args.commits, 1)), latest
    )


def _unused(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List directories left by dropped tables, overwrites and aborted loads; nothing is deleted."""
    folders = Store(spark, args.location).unused_folders()
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a stored report, or an auxiliary table such as the rejected records."""
    return Store(spark, args.location).read(args.name)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in job on a data directory or a sales table."""
    return discover_jobs()[args.job](spark, args.data_dir)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Sales analytics on Spark."
    )
    parser.add_argument(
        "--spark-log-level", default="ERROR", help="such as WARN or INFO"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *positional_args: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for arg_name in positional_args:
            sub.add_argument(arg_name)
        sub.add_argument(
            "--rows", type=int, default=50, help="how many result rows to print"
        )
        sub.add_argument("--output", help="a new folder for the whole result")
        sub.add_argument("--format", choices=OUTPUT_OPTIONS, default="parquet")
        return sub

    create_group = add_command(
        "create", _create, "table"
    ).add_mutually_exclusive_group()
    create_group.add_argument(
        "--by-month", action="store_true", help="store loads by order month"
    )
    create_group.add_argument(
        "--from-parquet", help="existing sales to start from, shared in place"
    )
    check_parser = add_command("check", _check, "csv")
    cleaning_parsers = [
        add_command("preview", _preview, "csv"),
        add_command("ingest", _ingest, "csv", "table"),
        add_command("rebuild", _rebuild, "csv", "table", "reports"),
    ]
    for sub in (check_parser, *cleaning_parsers):
        sub.add_argument(
            "--multi-line", action="store_true", help="allow line breaks in quotes"
        )
    for sub in cleaning_parsers:
        date_group = sub.add_mutually_exclusive_group()
        for option, (date_parser, help_text) in DATE_OPTIONS.items():
            date_group.add_argument(
                option,
                dest="other_dates",
                action="store_const",
                const=date_parser,
                help=help_text,
            )
    add_command("publish", _publish, "table", "reports")
    add_command("refresh", _refresh, "table", "reports")
    add_command("mart", _mart, "table", "reports").add_argument("name", choices=MARTS)
    add_command("star", _star, "table", "star")
    add_command("drift", _drift, "records", "table")
    add_command("load-staged", _load_staged, "staged", "table").add_argument(
        "--mode", choices=STAGED_LOADS, default="append"
    )
    add_command("load-records", _load_records, "records", "table")
    add_command("stream", _stream, "inbox", "table").add_argument(
        "--every",
        help="a trigger interval such as '5 minutes'; by default, catch up and stop",
    )
    add_command("partition", _partition, "table").add_argument(
        "--for-lookups",
        action="store_true",
        help="also sort by line, country, status and date",
    )
    add_command("compact", _compact, "table")
    add_command("profile", _profile, "table")
    lookup_parser = add_command("lookup", _lookup, "table")
    for bound in ("--start", "--end"):
        lookup_parser.add_argument(
            bound, type=date.fromisoformat, help="an order date, included"
        )
    for filter_option in ("--product-line", "--country", "--status"):
        lookup_parser.add_argument(
            filter_option, action="append", help="may be given several times"
        )
    add_command("sql", _sql, "table", "query")
    add_command("changes", _changes, "table").add_argument(
        "--commits", type=int, default=1, help="how many commits to look back"
    )
    add_command("unused", _unused, "location")
    add_command("show", _show, "location", "name")
    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    subparsers.add_parser("jobs", help="List the ready-made jobs.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _parser().parse_args(argv)
    if args.command is None:
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    settings = {"spark.log.level": args.spark_log_level}
    spark = SparkSession.getActiveSession() or build_session(settings=settings)
    try:
        result = args.command(spark, args)
        if args.output:
            result.write.save(args.output, args.format, **OUTPUT_OPTIONS[args.format])
        else:
            result.show(args.rows, truncate=False)
    except USER_ERRORS as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
