"""Product analytics: ABC analysis, return rates, product line history and price-volume-mix."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.money import (
    MONEY_TYPE,
    percentage,
    ratio,
    sum_amount,
    sum_or_zero,
)
from orderloom.functions.text import is_known
from orderloom.operators.running import with_running_totals
from orderloom.session import materialize
from orderloom.sources.datasets import AS_OF, read_sales


def abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each product an ABC class by revenue to help prioritize inventory and effort.

    In descending revenue order, ``A`` products are those needed to reach ``a_percent`` of total
    revenue and ``B`` products those needed to reach ``b_percent``. Ties are broken by product code.
    """
    products = materialize(
        sales.groupBy("product_code").agg(
            sum_or_zero("total_amount").alias("total_revenue")
        )
    )
    grand_total = products.agg(sum_amount("total_revenue")).scalar()
    preceding_revenue_x100 = (F.col("revenue_so_far") - F.col("total_revenue")) * 100
    abc_class = (
        F.when(preceding_revenue_x100 < grand_total * a_percent, "A")
        .when(preceding_revenue_x100 < grand_total * b_percent, "B")
        .otherwise("C")
    )
    sort_order = [F.desc("total_revenue"), "product_code"]
    return with_running_totals(
        products, sort_order, {"revenue_so_far": "total_revenue"}
    ).select(
        "product_code",
        "total_revenue",
        percentage("revenue_so_far", grand_total).alias("cumulative_percentage"),
        abc_class.alias("abc_class"),
    )


def return_rates(sales: DataFrame, z_score: float = 3.0) -> DataFrame:
    """Compute each product's return rate over its delivered and returned order lines.

    ``alert`` flags products whose Wilson score lower bound at ``z_score`` exceeds the overall
    return rate, so products with small samples need stronger evidence.
    """
    products = materialize(
        sales.filter(F.col("status").isin("Delivered", "Returned"))
        .groupBy("product_code")
        .agg(
            F.count("*").alias("arrived_lines"),
            F.count_if(F.col("status") == "Returned").alias("returned_lines"),
        )
    )
    arrived = F.col("arrived_lines")
    returned = F.col("returned_lines")
    overall_rate = products.agg(F.sum(returned) / F.sum(arrived)).scalar()
    margin = z_score * F.sqrt(returned * (1 - returned / arrived) + z_score**2 / 4)
    lower_bound = (returned + z_score**2 / 2 - margin) / (arrived + z_score**2)
    return products.select(
        "*",
        percentage(returned, arrived).alias("return_percentage"),
        (lower_bound > overall_rate).alias("alert"),
    )


def product_line_history(sales: DataFrame) -> DataFrame:
    """Return each product's product line history as a type 2 slowly changing dimension.

    Each day uses its most frequent known product line, with ties broken alphabetically.
    ``valid_to`` is the next version's ``valid_from``, or null for the current version. A product
    has at most one row per calendar day, so its window partition stays small.
    """
    frequency_sort_key = F.struct(-F.col("count"), "product_line")
    window = Window.partitionBy("product_code").orderBy("order_date")
    return (
        sales.filter(is_known("product_line"))
        .groupBy("product_code", "order_date", "product_line")
        .count()
        .groupBy("product_code", "order_date")
        .agg(F.min_by("product_line", frequency_sort_key).alias("product_line"))
        .withColumn(
            "unchanged",
            F.equal_null("product_line", F.lag("product_line").over(window)),
        )
        .filter("NOT unchanged")
        .select(
            "product_code",
            F.row_number().over(window).alias("version_no"),
            "product_line",
            F.col("order_date").alias("valid_from"),
            F.lead("order_date").over(window).alias("valid_to"),
        )
    )


def price_volume_mix(sales: DataFrame, as_of: date) -> DataFrame:
    """Decompose each product line's year-over-year revenue change into four additive effects.

    For products sold in both years, ``volume_effect`` is the change in units valued at prior-year
    prices and mix, ``mix_effect`` comes from shifts between products, and ``price_effect`` from
    price changes. ``range_effect`` is the revenue of new products minus that of products no longer
    sold. Only lines with a positive quantity and a non-null amount are included.
    The year of ``as_of`` is compared year-to-date with the same period of the prior year.
    """
    year = F.year("order_date")
    is_comparable = F.col("order_date") <= F.add_months(F.lit(as_of), -12)
    yearly = (
        sales.filter("quantity > 0 AND total_amount IS NOT NULL")
        .filter(F.col("order_date") <= as_of)
        .groupBy(
            "product_line",
            "product_code",
            year.alias("year"),
            is_comparable.alias("comparable"),
        )
        .agg(
            F.sum("quantity").alias("units"),
            sum_amount("total_amount").alias("revenue"),
        )
    )
    year_over_year = (
        yearly.withColumn("years_on", F.explode(F.lit([0, 1])))
        .filter("years_on = 0 OR comparable")
        .groupBy(
            "product_line", "product_code", F.expr("year + years_on AS sales_year")
        )
        .agg(
            F.expr("sum(units) FILTER (WHERE years_on = 0) AS units"),
            F.expr("sum(units) FILTER (WHERE years_on = 1) AS old_units"),
            F.expr("sum(revenue) FILTER (WHERE years_on = 0) AS revenue"),
            F.expr("sum(revenue) FILTER (WHERE years_on = 1) AS old_revenue"),
        )
    )
    in_both_years = F.isnotnull("units") & F.isnotnull("old_units")
    units, prior_units = (
        F.sum(F.when(in_both_years, F.col(name))) for name in ("units", "old_units")
    )
    revenue, prior_revenue = (
        sum_or_zero(F.when(in_both_years, F.col(name)))
        for name in ("revenue", "old_revenue")
    )
    revenue_at_prior_mix = F.zeroifnull(ratio(prior_revenue * units, prior_units))
    # Keep this sum in decimal: an erroneous price times many units can overflow 64-bit cents.
    revenue_at_prior_prices = F.zeroifnull(
        F.sum(ratio(F.col("old_revenue") * F.col("units"), "old_units"))
    )
    metrics = {
        "previous_revenue": sum_or_zero("old_revenue"),
        "volume_effect": revenue_at_prior_mix - prior_revenue,
        "mix_effect": revenue_at_prior_prices - revenue_at_prior_mix,
        "price_effect": revenue - revenue_at_prior_prices,
        "range_effect": (sum_or_zero("revenue") - revenue)
        - (sum_or_zero("old_revenue") - prior_revenue),
        "revenue": sum_or_zero("revenue"),
    }
    return year_over_year.groupBy("product_line", "sales_year").agg(
        *(value.cast(MONEY_TYPE).alias(name) for name, value in metrics.items())
    )


def run_product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their share of total revenue."""
    return abc_classes(read_sales(spark, data_dir))


def run_product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product return rates and flag those significantly above the overall rate."""
    return return_rates(read_sales(spark, data_dir))


def run_product_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's product line assignments with their effective date ranges."""
    return product_line_history(read_sales(spark, data_dir))


def run_price_volume_mix(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Break down each product line's yearly revenue change by volume, mix, price and range."""
    return price_volume_mix(read_sales(spark, data_dir), as_of)
