"""The monthly sales report, updated incrementally as order lines are stored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.dates import sales_month
from orderloom.functions.money import mean_amount, sum_amount
from orderloom.sources.datasets import read_sales
from orderloom.sources.store import Store, Transaction
from orderloom.streaming.runner import replay, start_job

MONTHLY_TREND = "monthly_trend"

_TOTAL_COLUMNS = [
    "total_units_sold",
    "total_revenue",
    "avg_order_line_value",
    "total_order_lines",
]


def start_monthly_trend(
    lines: DataFrame, output: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that keeps ``monthly_trend`` equal to the batch report, including late data.

    Streaming aggregations don't support distinct counts, so each line updates two state entries:
    the monthly totals, keyed by a null order number, and an entry for its month and order. An
    order is new to a month if no earlier trigger has updated that entry. Unlike
    ``dropDuplicates``, this pre-aggregates the lines of a very large order before the shuffle.
    """
    amount = F.when(F.isnull("order_number"), F.col("total_amount"))
    entries = (
        lines.withColumn(
            "order_number", F.explode(F.array("order_number", F.lit(None)))
        )
        .withColumn("trigger_time", F.current_timestamp())
        .groupBy(sales_month(), "order_number")
        .agg(
            (F.min("trigger_time") == F.max("trigger_time")).alias("is_new"),
            F.sum("quantity").alias("total_units_sold"),
            sum_amount(amount).alias("total_revenue"),
            mean_amount(amount).alias("avg_order_line_value"),
            F.count("*").alias("total_order_lines"),
        )
    )
    return start_job(
        MONTHLY_TREND, entries, output.begin, _update_report, every, "update"
    )


def _update_report(change: Transaction, entries: DataFrame) -> None:
    """Add new orders to each month's count and keep its latest totals (highest line count)."""
    updates = entries.selectExpr(
        "sales_month",
        "bigint(is_new AND order_number IS NOT NULL) AS total_orders",
        *(
            f"IF(order_number IS NULL, {name}, NULL) AS {name}"
            for name in _TOTAL_COLUMNS
        ),
    )
    report = (
        change.read_or_empty(MONTHLY_TREND, like=updates)
        .unionByName(updates)
        .groupBy("sales_month")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            *(
                F.max_by(name, "total_order_lines").alias(name)
                for name in _TOTAL_COLUMNS
            ),
        )
    )
    change.replace(MONTHLY_TREND, report)


def run_stream_monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored order lines as a stream and return the resulting monthly report."""
    output = Store.scratch(spark)
    lines = read_sales(spark, data_dir).select(
        "id", "order_number", "order_date", "quantity", "total_amount"
    )
    replay(lines, "id", lambda stream: start_monthly_trend(stream, output))
    return output.read(MONTHLY_TREND).orderBy("sales_month")
