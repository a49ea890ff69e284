"""The seven standard sales reports, a table profile, and order line lookups.

Reports include order lines of every status. String comparisons are exact, null keys form their own
group, and sums and distinct counts ignore nulls. Distinct counts are exact: they shuffle on both
the grouping key and the counted value, so a skewed month or country is spread across all tasks.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import sales_month
from orderloom.functions.money import (
    MONEY_TYPE,
    growth_percentage,
    mean_amount,
    ratio,
    sum_amount,
)
from orderloom.operators.groups import (
    ranking_order,
    previous_value,
    rank_by,
    share_of_total,
    top_k,
)
from orderloom.operators.joins import null_safe_join
from orderloom.schema import BUSINESS_COLUMNS
from orderloom.sources.datasets import read_sales

PRODUCT_KEY = ["product_code", "product_line"]
CUSTOMER_KEY = ["customer_name", "country"]


def monthly_sales_trend(sales: DataFrame) -> DataFrame:
    """Aggregate orders, units, revenue and average line value for each month with sales."""
    return (
        sales.groupBy(sales_month())
        .agg(
            _count_orders(),
            _sum_units(),
            _sum_revenue(),
            mean_amount("total_amount").alias("avg_order_line_value"),
            F.count("*").alias("total_order_lines"),
        )
        .orderBy("sales_month")
    )


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by revenue, with their average and effective prices."""
    products = _group_top_k_by_revenue(sales, PRODUCT_KEY, k).agg(
        _count_orders("times_ordered"),
        _sum_units(),
        _sum_revenue(),
        mean_amount("unit_price").alias("avg_unit_price"),
        ratio(_sum_revenue(), _sum_units()).alias("effective_price_per_unit"),
    )
    return top_k(products, "total_revenue", PRODUCT_KEY, k)


def top_customers(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by revenue, with their average line and order values."""
    customers = _group_top_k_by_revenue(sales, CUSTOMER_KEY, k).agg(
        _count_orders(),
        _sum_units("total_units_purchased"),
        _sum_revenue(),
        mean_amount("total_amount").alias("avg_order_line_value"),
        ratio(_sum_revenue(), _count_orders()).alias("avg_order_value"),
    )
    return top_k(customers, "total_revenue", CUSTOMER_KEY, k)


def sales_by_country(sales: DataFrame) -> DataFrame:
    """Aggregate orders, customers, units, revenue and revenue share by country."""
    return (
        sales.groupBy("country")
        .agg(
            _count_orders(),
            _count_customers(),
            _sum_units(),
            _sum_revenue(),
            mean_amount("total_amount").alias("avg_order_line_value"),
        )
        .withColumn("revenue_percentage", share_of_total("total_revenue"))
        .orderBy(*ranking_order("total_revenue", ["country"]))
    )


def month_over_month_growth(sales: DataFrame) -> DataFrame:
    """Compare each month's revenue with the most recent prior month that has sales."""
    revenue = F.col("monthly_revenue")
    previous_revenue = F.col("previous_month_revenue")
    return (
        sales.groupBy(sales_month())
        .agg(_sum_revenue("monthly_revenue"), _count_orders("monthly_orders"))
        .withColumn(
            "previous_month_revenue", previous_value("monthly_revenue", "sales_month")
        )
        .withColumns(
            {
                "revenue_change": (revenue - previous_revenue).cast(MONEY_TYPE),
                "growth_percentage": growth_percentage(revenue, previous_revenue),
            }
        )
        .orderBy("sales_month")
    )


def deal_size_analysis(sales: DataFrame) -> DataFrame:
    """Break down order lines, orders, customers and revenue by deal size."""
    return (
        sales.groupBy("deal_size")
        .agg(
            F.count("*").alias("total_transactions"),
            _count_orders(),
            _count_customers(),
            _sum_units(),
            _sum_revenue(),
            mean_amount("total_amount").alias("avg_transaction_value"),
        )
        .withColumns(
            {
                "revenue_percentage": share_of_total("total_revenue"),
                "transaction_percentage": share_of_total("total_transactions"),
            }
        )
        .orderBy(*ranking_order("total_revenue", ["deal_size"]))
    )


def product_line_performance(sales: DataFrame) -> DataFrame:
    """Rank product lines by revenue, with sales metrics, revenue share and revenue per product."""
    return (
        sales.groupBy("product_line")
        .agg(
            _count_orders(),
            _count_customers(),
            F.count_distinct("product_code").alias("unique_products"),
            _sum_units(),
            _sum_revenue(),
            mean_amount("total_amount").alias("avg_transaction_value"),
        )
        .select(
            rank_by("total_revenue").alias("revenue_rank"),
            "*",
            share_of_total("total_revenue").alias("revenue_percentage"),
            ratio("total_revenue", "unique_products").alias("revenue_per_product"),
        )
        .orderBy(*ranking_order("total_revenue", ["product_line"]))
    )


def table_profile(sales: DataFrame) -> DataFrame:
    """Return a one-row summary of the table's row count, date range, revenue and distinct counts.

    Customers are counted in a single-column subquery. All other metrics come from a small rollup,
    which avoids expanding every row once for each of the four distinct counts.
    """
    rollup = sales.groupBy("product_line", "country", sales_month()).agg(
        F.count("*").alias("lines"),
        F.min("order_date").alias("earliest"),
        F.max("order_date").alias("latest"),
        _sum_revenue(),
    )
    return rollup.agg(
        F.zeroifnull(F.sum("lines")).alias("total_records"),
        F.min("earliest").alias("earliest_date"),
        F.max("latest").alias("latest_date"),
        sum_amount("total_revenue").alias("total_sales"),
        sales.agg(_count_customers()).scalar().alias("unique_customers"),
        F.count_distinct("product_line").alias("product_lines"),
        F.count_distinct("country").alias("countries"),
        F.count_distinct("sales_month").alias("covered_months"),
    )


def sales_slice(
    sales: DataFrame,
    start: date | None = None,
    end: date | None = None,
    product_lines: Sequence[str] | None = None,
    countries: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Return order lines from ``start`` to ``end``, inclusive, that match all given filters.

    All predicates are pushed down to the Parquet scan, where data skipping replaces indexes.
    """
    if start:
        sales = sales.filter(F.col("order_date") >= start)
    if end:
        sales = sales.filter(F.col("order_date") <= end)
    filters = {"product_line": product_lines, "country": countries, "status": statuses}
    for column, values in filters.items():
        if values is not None:
            sales = sales.filter(F.col(column).isin(list(values)))
    return sales.select("id", *BUSINESS_COLUMNS)


def _group_top_k_by_revenue(sales: DataFrame, keys: list[str], k: int) -> GroupedData:
    """Filter sales to the top ``k`` groups by revenue and group them by ``keys``.

    Ranking by a simple sum first limits the shuffle for distinct order counts to those ``k``
    groups.
    """
    top_keys = top_k(
        sales.groupBy(*keys).agg(_sum_revenue()), "total_revenue", keys, k
    ).select(*keys)
    return null_safe_join(sales, F.broadcast(top_keys), keys, "left_semi").groupBy(
        *keys
    )


def _count_orders(name: str = "total_orders") -> Column:
    return F.count_distinct("order_number").alias(name)


def _count_customers() -> Column:
    return F.count_distinct("customer_name").alias("unique_customers")


def _sum_units(name: str = "total_units_sold") -> Column:
    return F.sum("quantity").alias(name)


def _sum_revenue(name: str = "total_revenue") -> Column:
    return sum_amount("total_amount").alias(name)


def run_monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, units and revenue by month."""
    return monthly_sales_trend(read_sales(spark, data_dir))


def run_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten products by revenue."""
    return top_products(read_sales(spark, data_dir))


def run_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten customers by revenue."""
    return top_customers(read_sales(spark, data_dir))


def run_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and revenue share by country."""
    return sales_by_country(read_sales(spark, data_dir))


def run_month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month revenue growth."""
    return month_over_month_growth(read_sales(spark, data_dir))


def run_deal_size_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, revenue share and transaction share by deal size."""
    return deal_size_analysis(read_sales(spark, data_dir))


def run_product_line_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product lines by revenue."""
    return product_line_performance(read_sales(spark, data_dir))


def run_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary statistics and coverage for the sales table."""
    return table_profile(read_sales(spark, data_dir))


def run_sales_slice(
    spark: SparkSession,
    data_dir: str,
    start: date | None = date(2023, 1, 1),
    end: date | None = date(2023, 12, 31),
    product_lines: Sequence[str] | None = ("Garden Tools", "Kitchenware"),
    countries: Sequence[str] | None = ("Veldoria", "Lusmeria"),
    statuses: Sequence[str] | None = ("Delivered",),
) -> DataFrame:
    """Filter order lines by date range, product line, country and status."""
    return sales_slice(
        read_sales(spark, data_dir), start, end, product_lines, countries, statuses
    )
