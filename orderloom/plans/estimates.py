"""Approximate aggregations using bounded-size sketches, each with one scan and minimal shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import sales_month
from orderloom.functions.money import sum_amount
from orderloom.sources.datasets import read_sales
from orderloom.sources.store import Store

# 2**14 registers give a standard error of 0.8%, so an error of 5% is six standard errors away.
SKETCH_BITS = 14
PERCENTILES = [1, 25, 50, 75, 95, 99]
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2000
# With this many counters, the error in a product's count is less than 0.03% of all lines.
TRACKED_PRODUCTS = 10_000


def product_line_counts(sales: DataFrame) -> DataFrame:
    """Compute exact line counts and revenue, and approximate distinct counts, per product line."""
    return sales.groupBy("product_line").agg(
        F.count("*").alias("total_lines"),
        sum_amount("total_amount").alias("total_revenue"),
        F.hll_sketch_estimate(_hll_sketch("order_number")).alias("approx_orders"),
        F.hll_sketch_estimate(_hll_sketch("customer_name")).alias("approx_customers"),
        F.hll_sketch_estimate(_hll_sketch("product_code")).alias("approx_products"),
    )


def reach_summaries(sales: DataFrame) -> DataFrame:
    """Compute the line count and a customer HLL sketch (at most 16 kB) per country and month."""
    return sales.groupBy("country", sales_month()).agg(
        F.count("*").alias("total_lines"),
        _hll_sketch("customer_name").alias("customers"),
    )


def customer_reach(summaries: DataFrame) -> DataFrame:
    """Estimate distinct customers by country and month, quarter or year from ``reach_summaries``."""
    return (
        summaries.withColumn("grain", F.explode(F.lit(["month", "quarter", "year"])))
        .groupBy(
            "country", "grain", F.expr("trunc(sales_month, grain) AS period_start")
        )
        .agg(
            F.sum("total_lines").alias("total_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def line_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the line amount ``PERCENTILES`` per deal size, without interpolation."""
    probabilities = [percent / 100 for percent in PERCENTILES]
    return (
        sales.dropna(subset="total_amount")
        .groupBy("deal_size")
        .agg(
            F.count("*").alias("total_lines"),
            F.percentile_approx("total_amount", probabilities, QUANTILE_ACCURACY).alias(
                "amounts"
            ),
        )
        .select("*", F.posexplode(F.lit(PERCENTILES)).alias("place", "percentile"))
        .selectExpr(
            "deal_size", "percentile", "total_lines", "amounts[place] AS approx_amount"
        )
    )


def best_sellers(sales: DataFrame, min_share: float = 1 / 200) -> DataFrame:
    """Return the products on at least ``min_share`` of all lines, with approximate counts.

    The threshold is lowered by 10% so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    max_products = int(2 / min_share)
    num_counters = max(TRACKED_PRODUCTS, 25 * max_products)
    return (
        sales.selectExpr(
            f"approx_top_k(product_code, {max_products}, {num_counters}) AS top",
            "count(*) AS table_lines",
        )
        .selectExpr("inline(top) AS (product_code, approx_lines)", "table_lines")
        .filter(F.col("approx_lines") >= F.col("table_lines") * threshold)
    )


def _hll_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch, hashing values first so that empty strings are not skipped."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_BITS
    )


def run_approx_product_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct orders, customers and products of each product line."""
    return product_line_counts(read_sales(spark, data_dir))


def run_approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly customer sketches and estimate each country's reach from them alone."""
    summaries = reach_summaries(read_sales(spark, data_dir))
    return customer_reach(Store.scratch(spark).publish("reach_summaries", summaries))


def run_approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line amount quantiles for each deal size."""
    return line_value_quantiles(read_sales(spark, data_dir))


def run_approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that appear on at least 0.5% of all order lines."""
    return best_sellers(read_sales(spark, data_dir))
