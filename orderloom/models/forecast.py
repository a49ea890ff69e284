"""Revenue forecasts for every country and product line.

A single series is too noisy to estimate seasonality, so the forecast is top-down. Each product
line is projected from the same month of earlier years, scaled by the overall annual growth rate,
and then allocated to countries by their recent share of its revenue.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import month_index
from orderloom.functions.money import sum_amount
from orderloom.models.seasons import HORIZON_MONTHS, compute_projection_weights
from orderloom.session import materialize
from orderloom.sources.datasets import CUTOFF_DATE, read_sales

# Monthly decay factor used when computing a country's revenue share.
SHARE_DECAY = 0.95
# Fraction of total revenue blended into each product line, to stabilise seasonality for small ones.
POOLING_WEIGHT = 0.02


def sales_forecast(sales: DataFrame, cutoff: date) -> DataFrame:
    """Forecast six months of revenue per active series after ``cutoff``, which is a month end.

    A series is active if it has an order line in the twelve months up to the cutoff. The full
    history is used. Internally, ``month`` is the offset from the cutoff month, and ``seen`` is
    that month's revenue as of the cutoff.
    """
    series_keys = ["country", "product_line"]
    month = F.col("month")
    months_ahead = F.col("ahead")
    month_offset = month_index("order_date") - (cutoff.year * 12 + cutoff.month)
    monthly = materialize(
        sales.dropna(subset=series_keys)
        .groupBy(*series_keys, month_offset.alias("month"))
        .agg(
            sum_amount("total_amount").alias("revenue"),
            sum_amount(
                F.when(F.col("order_date") <= cutoff, F.col("total_amount"))
            ).alias("seen"),
        )
        .withColumn("seen", F.greatest("seen", F.lit(0)))
    )
    monthly_rows = (
        monthly.filter(month <= 0).groupBy(month).agg(F.sum("seen")).collect()
    )
    totals = {offset: float(revenue) for offset, revenue in sorted(monthly_rows)}
    # Each month's weight in a country's share (step 0) and in each forecast step.
    weights = {
        offset: [SHARE_DECAY**-offset, *step_weights]
        for offset, step_weights in compute_projection_weights(totals).items()
    }
    # One row per calendar month is always small enough to broadcast.
    weights_df = sales.sparkSession.createDataFrame(
        weights.items(), "month int, w array<double>"
    )
    steps = range(HORIZON_MONTHS + 1)

    def pooled_revenue(step: int) -> Column:
        """Return the product line's weighted revenue plus a small fraction of the overall total."""
        overall_total = sum(
            step_weights[step] * totals[offset]
            for offset, step_weights in weights.items()
        )
        return (
            F.sum(f"step_{step}").over(Window.partitionBy("product_line"))
            + POOLING_WEIGHT * overall_total
        )

    revenue_entry = F.when(
        month.between(-11, HORIZON_MONTHS), F.struct(month, "revenue")
    )
    return (
        monthly.join(F.broadcast(weights_df), "month", "left")
        .groupBy(*series_keys)
        .agg(
            F.bool_or(month.between(-11, 0)).alias("is_active"),
            F.map_from_entries(F.collect_list(revenue_entry)).alias("revenues"),
            *(F.expr(f"sum(seen * w[{step}]) AS step_{step}") for step in steps),
        )
        .withColumns(
            {
                "share": F.try_divide("step_0", pooled_revenue(0)),
                "line": F.array(*map(pooled_revenue, steps)),
            }
        )
        .filter("is_active")
        .withColumn("ahead", F.explode(F.lit(list(steps[1:]))))
        .select(
            *series_keys,
            F.add_months(F.lit(cutoff.replace(day=1)), months_ahead).alias(
                "sales_month"
            ),
            F.expr("zeroifnull(share * line[ahead]) AS forecast_revenue"),
            F.expr("zeroifnull(try_element_at(revenues, ahead)) AS actual_revenue"),
            F.expr(
                "zeroifnull(try_element_at(revenues, ahead - 12)) AS year_ago_revenue"
            ),
        )
    )


def run_sales_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Forecast six months of revenue for every country and product line."""
    return sales_forecast(read_sales(spark, data_dir), cutoff)
