"""Publish the standard reports and incrementally refresh the monthly trend."""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import sales_month
from orderloom.operators.groups import ranking_order
from orderloom.plans import reports
from orderloom.plans.staged_loads import append_ignore_conflicts
from orderloom.schema import SALES_TABLE
from orderloom.session import run_concurrently, create_scratch_folder
from orderloom.sources import filesystem
from orderloom.sources.datasets import read_staged
from orderloom.sources.sales_table import SalesTable, read_months, create_scratch_copy
from orderloom.sources.store import Snapshot, Store, Transaction


class Report(NamedTuple):
    """A standard report's builder, grouping keys, and order count and revenue column names."""

    build: Callable[[DataFrame], DataFrame]
    keys: list[str]
    orders: str = "total_orders"
    revenue: str = "total_revenue"

    def order(self) -> list[Column]:
        """Return the sort order: chronological for monthly reports, otherwise by revenue."""
        is_monthly = self.keys == ["sales_month"]
        return (
            [F.col("sales_month")]
            if is_monthly
            else ranking_order(self.revenue, self.keys)
        )


REPORTS = {
    "q1_monthly_sales_trend": Report(reports.monthly_sales_trend, ["sales_month"]),
    "q2_top_products": Report(
        reports.top_products, reports.PRODUCT_KEY, orders="times_ordered"
    ),
    "q3_top_customers": Report(reports.top_customers, reports.CUSTOMER_KEY),
    "q4_sales_by_country": Report(reports.sales_by_country, ["country"]),
    "q5_month_over_month_growth": Report(
        reports.month_over_month_growth,
        ["sales_month"],
        "monthly_orders",
        "monthly_revenue",
    ),
    "q6_deal_size_analysis": Report(reports.deal_size_analysis, ["deal_size"]),
    "q7_product_line_performance": Report(
        reports.product_line_performance, ["product_line"]
    ),
}
MONTHLY_TREND_TABLE = "monthly_trend"


def publish_reports(
    spark: SparkSession, table_location: str, output_folder: str
) -> DataFrame:
    """Publish all ``REPORTS`` from one table snapshot, atomically replacing previous versions.

    Each is stored under its name, with all its columns and a ``row_position``. Returns an index
    of the stored rows: report, position, group, orders and revenue.
    """
    sales = SalesTable(spark, table_location).read()
    with Store(spark, output_folder).begin() as output:
        indexes = run_concurrently(
            spark, *(partial(_publish_report, output, name, sales) for name in REPORTS)
        )
    return reduce(DataFrame.unionByName, indexes)


def _publish_report(output: Transaction, name: str, sales: DataFrame) -> DataFrame:
    report = REPORTS[name]
    window = Window.orderBy(*report.order())
    rows = report.build(sales).withColumn("row_position", F.row_number().over(window))
    return output.replace(name, rows).selectExpr(
        f"'{name}' AS report",
        "row_position",
        f"string({report.keys[0]}) AS group_label",
        f"{report.orders} AS total_orders",
        f"{report.revenue} AS total_revenue",
    )


def refresh_monthly_trend(table: SalesTable, output: Store) -> DataFrame:
    """Create the monthly trend, or refresh it incrementally by recomputing only changed months.

    The report tracks which table folders it has processed, so it can catch up after any number
    of loads and merges. ``refreshed`` flags the months computed by this call.
    """
    snapshot = table.store.snapshot()
    with output.begin() as txn:
        months = _find_changed_months(
            snapshot, covered=txn.properties.get(MONTHLY_TREND_TABLE)
        )
        if months is None:
            trend = _recompute_trend(snapshot.read(SALES_TABLE))
        else:
            unchanged = txn.read(MONTHLY_TREND_TABLE).filter(
                ~F.col("sales_month").isin(months)
            )
            trend = _recompute_trend(read_months(snapshot, months)).unionByName(
                unchanged.withColumn("refreshed", F.lit(False))
            )
        txn.properties[MONTHLY_TREND_TABLE] = snapshot.folders(SALES_TABLE)
        return txn.replace(MONTHLY_TREND_TABLE, trend).orderBy("sales_month")


def _find_changed_months(
    sales: Snapshot, covered: list[str] | None
) -> list[date] | None:
    """Return the months in folders added to or removed from the table, compared with ``covered``.

    Return None if a full refresh is needed: there is no previous report, or removed folders have
    already been deleted from storage.
    """
    if covered is None:
        return None
    changed_folders = sorted(set(covered) ^ set(sales.folders(SALES_TABLE)))
    if not all(
        filesystem.exists(sales.spark, sales.path(folder)) for folder in changed_folders
    ):
        return None
    months = sales.read(SALES_TABLE, changed_folders).select(sales_month()).distinct()
    return [row.sales_month for row in months.collect()]


def _recompute_trend(sales: DataFrame) -> DataFrame:
    return reports.monthly_sales_trend(sales).withColumn("refreshed", F.lit(True))


def run_publish_sales_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all seven reports and return an index of their rows."""
    table = create_scratch_copy(spark, data_dir)
    return publish_reports(spark, table.store.location, create_scratch_folder(spark))


def run_refresh_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly trend, load the staged rows, and refresh the months with new lines."""
    table = create_scratch_copy(spark, data_dir)
    output = Store.scratch(spark)
    refresh_monthly_trend(table, output)
    append_ignore_conflicts(table, read_staged(spark, data_dir))
    return refresh_monthly_trend(table, output)
