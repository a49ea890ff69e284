"""Anomaly detection for daily revenue and unit prices."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.money import MONEY_TYPE, cents
from orderloom.operators.joins import broadcast_if_small
from orderloom.operators.running import order_statistics
from orderloom.operators.skew import LARGE_GROUP_THRESHOLD, split_large_groups
from orderloom.session import materialize
from orderloom.sources.datasets import AS_OF, read_sales

BASELINE_WEEKS = 8


def daily_revenue_anomalies(
    sales: DataFrame, as_of: date, z_threshold: int = 3
) -> DataFrame:
    """Find days up to ``as_of`` when a product line's revenue deviates from its weekday baseline.

    The baseline is the same weekday in the previous eight weeks, at least half of which must have
    had sales. Days without sales count as zero and can also be flagged. The comparison uses whole
    cents, so rounding never flags a day exactly ``z_threshold`` standard deviations from the mean.
    """
    n = BASELINE_WEEKS
    daily_revenue = (
        sales.filter(F.isnotnull("product_line") & (F.col("order_date") <= as_of))
        .groupBy("product_line", "order_date")
        .agg(
            F.zeroifnull(F.sum(cents("total_amount")))
            .cast("decimal(18,0)")
            .alias("cents")
        )
    )
    # Explode each day to the dates whose baseline includes it; this also adds days without sales.
    # excess is n times the deviation from the mean, and spread is n * (n - 1) times the variance.
    baseline_filter = "FILTER (WHERE weeks_later > 0)"
    return (
        daily_revenue.selectExpr("*", f"explode(sequence(0, {n})) AS weeks_later")
        .groupBy(
            "product_line",
            F.expr("date_add(order_date, 7 * weeks_later) AS sales_date"),
        )
        .agg(
            F.expr("zeroifnull(sum(cents) FILTER (WHERE weeks_later = 0)) AS own"),
            F.expr(f"sum(cents) {baseline_filter} AS total"),
            F.expr(f"sum(cents * cents) {baseline_filter} AS squares"),
            F.expr("count_if(weeks_later > 0 AND cents <> 0) AS weeks_with_sales"),
        )
        .filter((F.col("sales_date") <= as_of) & (F.col("weeks_with_sales") >= n // 2))
        .selectExpr(
            "*",
            f"{n} * own - total AS excess",
            f"{n} * squares - total * total AS spread",
        )
        .filter(
            f"spread > 0 AND {n - 1} * excess * excess > {n * z_threshold**2} * spread"
        )
        .withColumn(
            "baseline_sd", F.expr(f"sqrt(double(spread) / {n * (n - 1)}) / 100")
        )
        .selectExpr(
            "product_line",
            "sales_date",
            f"CAST(own / 100 AS {MONEY_TYPE}) AS revenue",
            f"double(total) / {n * 100} AS baseline_mean",
            "baseline_sd",
            f"double(excess) / {n * 100} / baseline_sd AS z_score",
        )
    )


def unit_price_outliers(
    sales: DataFrame,
    mad_threshold: int = 10,
    min_lines: int = 10,
    limit: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Find order lines with outlying prices using the median absolute deviation (MAD).

    A line is flagged if its price is more than ``mad_threshold`` MADs from its product's median.
    Products with fewer than ``min_lines`` priced lines, or a MAD of zero, are skipped. The median
    and MAD are exact: they are multiples of half and quarter cents, which doubles represent
    exactly. For products with more than ``limit`` lines, both are computed across multiple tasks.
    """
    priced_lines = sales.dropna(subset="unit_price").select(
        "id", "product_code", "unit_price", cents("unit_price").alias("cents")
    )
    regular, skewed = split_large_groups(priced_lines, ["product_code"], limit)
    window = Window.partitionBy("product_code")
    lines = regular.withColumns(
        {"size": F.count("*").over(window), "median": F.median("cents").over(window)}
    ).withColumn("deviation", F.median(_absolute_deviation()).over(window))
    if skewed is not None:
        baselines = _compute_price_baselines(skewed)
        skewed = skewed.join(
            broadcast_if_small(baselines, baselines.count()), "product_code"
        )
        lines = lines.unionByName(skewed.select(lines.columns))
    is_eligible = (F.col("size") >= min_lines) & (F.col("deviation") > 0)
    return lines.filter(
        is_eligible & (_absolute_deviation() > F.col("deviation") * mad_threshold)
    ).selectExpr(
        "id",
        "product_code",
        "unit_price",
        "CAST(median / 100 AS decimal(14,4)) AS median_price",
        "CAST(deviation / 100 AS decimal(14,4)) AS median_deviation",
        "IF(cents > median, 'high', 'low') AS direction",
    )


def _absolute_deviation() -> Column:
    return F.abs(F.col("cents") - F.col("median"))


def _compute_price_baselines(lines: DataFrame) -> DataFrame:
    """Compute each product's ``size``, ``median`` and MAD (``deviation``) from price counts."""
    prices = materialize(
        lines.groupBy("product_code", "cents").agg(F.count("*").alias("weight"))
    )
    medians = materialize(
        _compute_medians(prices, ["product_code"], "cents", "median").drop("size")
    )
    deviations = prices.join(medians, "product_code").withColumn(
        "distance", _absolute_deviation()
    )
    return materialize(
        _compute_medians(deviations, medians.columns, "distance", "deviation")
    )


def _compute_medians(
    value_counts: DataFrame, keys: list[str], value_col: str, output_col: str
) -> DataFrame:
    rank_fns = {
        "lower": lambda size: F.shiftright(size + 1, 1),
        "upper": lambda size: F.shiftright(size + 2, 1),
    }
    middle_values = order_statistics(value_counts, keys, value_col, rank_fns)
    return middle_values.selectExpr(
        *keys, "size", f"(lower + upper) / 2 AS {output_col}"
    )


def run_daily_revenue_anomalies(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find days when a product line's revenue deviates from its weekday baseline."""
    return daily_revenue_anomalies(read_sales(spark, data_dir), as_of)


def run_unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose unit price is an outlier for the product."""
    return unit_price_outliers(read_sales(spark, data_dir))
