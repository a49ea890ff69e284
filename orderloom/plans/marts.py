"""Data marts for orders, customers and order line status history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import sum_amount, sum_or_zero
from orderloom.functions.text import is_known, known
from orderloom.operators.joins import filter_by_keys, union_all
from orderloom.operators.sequences import collapse_runs
from orderloom.operators.validation import filter_valid_rows
from orderloom.schema import BUSINESS_KEY
from orderloom.session import materialize
from orderloom.sources.datasets import read_sales, read_staged
from orderloom.sources.store import Store

ORDERS_TABLE = "orders"
CUSTOMERS_TABLE = "customers"
STATUS_HISTORY_TABLE = "status_history"


def order_mart(sales: DataFrame) -> DataFrame:
    """Return one row per order, using the first known customer and country by line number.

    The status is the one shared by all lines, or ``Mixed``. Unknown statuses are ignored.
    """

    def first_known(column: str) -> Column:
        sort_key = F.when(is_known(column), F.col("order_line_number"))
        return F.min_by(column, sort_key).alias(column)

    min_status = F.min(known("status"))
    max_status = F.max(known("status"))
    orders = sales.groupBy("order_number").agg(
        F.min("order_date").alias("order_date"),
        first_known("customer_name"),
        first_known("country"),
        F.when(min_status != max_status, "Mixed").otherwise(min_status).alias("status"),
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("total_units"),
        sum_amount("total_amount").alias("order_revenue"),
    )
    # Count distinct products separately to avoid shuffling the string columns once per product.
    product_counts = sales.groupBy("order_number").agg(
        F.count_distinct("product_code").alias("distinct_products")
    )
    sum_columns = ["total_units", "order_revenue"]
    return orders.join(product_counts, "order_number").select(
        *orders.drop(*sum_columns).columns, "distinct_products", *sum_columns
    )


def customer_mart(sales: DataFrame) -> DataFrame:
    """Return order history, revenue, top product line and order gaps for each known customer.

    Gaps are the days between consecutive order dates; an even number of gaps uses the lower median.
    The only list collected per customer has at most one entry per calendar day.
    """
    lines = sales.filter(is_known("customer_name"))
    customer_days = lines.groupBy("customer_name", "order_date").agg(
        F.max_by("country", "id").alias("country")
    )
    history = customer_days.groupBy("customer_name").agg(
        F.sort_array(F.collect_list("order_date")).alias("dates"),
        F.max_by("country", "order_date").alias("latest_country"),
    )
    order_counts = lines.groupBy("customer_name").agg(
        F.count_distinct("order_number").alias("total_orders")
    )
    revenue_sort_key = F.when(
        F.isnotnull("product_line"), F.struct(-F.col("revenue"), "product_line")
    )
    customer_revenue = (
        lines.groupBy("customer_name", "product_line")
        .agg(sum_or_zero("total_amount").alias("revenue"))
        .groupBy("customer_name")
        .agg(
            sum_or_zero("revenue").alias("total_revenue"),
            F.min_by("product_line", revenue_sort_key).alias("top_product_line"),
        )
    )
    gaps_expr = (
        "transform(slice(dates, 2, size(dates)), (day, i) -> datediff(day, dates[i]))"
    )
    return (
        history.join(order_counts, "customer_name")
        .join(customer_revenue, "customer_name")
        .withColumn("gaps", F.sort_array(F.expr(gaps_expr)))
        .selectExpr(
            "customer_name",
            "array_min(dates) AS first_order_date",
            "array_max(dates) AS last_order_date",
            "total_orders",
            "total_revenue",
            "latest_country",
            "top_product_line",
            "get(gaps, int((size(gaps) - 1) div 2)) AS median_gap_days",
            "array_max(gaps) AS longest_gap_days",
        )
    )


def status_history(sales: DataFrame, staged: DataFrame) -> DataFrame:
    """Return each order line's status history: the stored status, then valid staged updates.

    Resending the current status adds an observation but no new version. Stored lines with no
    updates make up most of the table and skip the sort.
    """
    updates = materialize(
        filter_valid_rows(staged).select(*BUSINESS_KEY, "status", "stage_id")
    )
    existing = sales.select(*BUSINESS_KEY, "status")
    matched = materialize(filter_by_keys(existing, updates, BUSINESS_KEY))
    unmatched = existing.join(matched, BUSINESS_KEY, "left_anti")
    versions = union_all(
        collapse_runs(union_all(matched, updates), BUSINESS_KEY, "stage_id", "status"),
        unmatched.selectExpr("*", "1 AS run_no", "1 AS length"),
    )
    return versions.selectExpr(
        *BUSINESS_KEY,
        "int(run_no) AS version_no",
        "status",
        "start AS from_stage_id",
        "next_start AS to_stage_id",
        "length AS observations",
        "next_start IS NULL AS is_current",
    )


def build_order_mart(sales: DataFrame, output: Store) -> DataFrame:
    """Write ``order_mart``, overwriting any previous version, and return the stored rows."""
    return output.publish(ORDERS_TABLE, order_mart(sales))


def build_customer_mart(sales: DataFrame, output: Store) -> DataFrame:
    """Write ``customer_mart``, overwriting any previous version, and return the stored rows."""
    return output.publish(CUSTOMERS_TABLE, customer_mart(sales))


def build_status_history(
    sales: DataFrame, staged: DataFrame, output: Store
) -> DataFrame:
    """Write ``status_history``, overwriting any previous version, and return the stored rows."""
    return output.publish(STATUS_HISTORY_TABLE, status_history(sales, staged))


def run_build_order_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order mart, with one row per order."""
    return build_order_mart(read_sales(spark, data_dir), Store.scratch(spark))


def run_build_customer_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer mart, with one row per customer."""
    return build_customer_mart(read_sales(spark, data_dir), Store.scratch(spark))


def run_order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status history table from order lines and their staged updates."""
    sales = read_sales(spark, data_dir)
    staged = read_staged(spark, data_dir)
    return build_status_history(sales, staged, Store.scratch(spark))
