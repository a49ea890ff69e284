"""Churn prediction and revenue forecasts for recently active customers.

A customer is recently active if it has an order line in the year up to the cutoff. Both models
train on snapshots of such customers at every earlier half year. Recent half years, and those in
the same season as the cutoff, get the highest weights. All of a customer's order lines contribute
to its features, with exponential time decay.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import sum_amount, sum_or_zero
from orderloom.functions.text import is_known
from orderloom.models.seasons import HORIZON_MONTHS, compute_projection_weights
from orderloom.session import materialize
from orderloom.sources.datasets import CUTOFF_DATE, read_sales

# Decay time constant: the age at which an order line's weight falls to 1/e.
LOOKBACK_DAYS = 730
# Training example weights: the decay per half year, and the multiplier for the opposite season.
EXAMPLE_DECAY = 0.6
OFF_SEASON_WEIGHT = 0.1

CHURN_FEATURES = [
    "log1p(recency_days)",
    "log1p(tenure_days)",
    "ln(order_days)",
    "log1p(last_year_order_days)",
    # Expected number of orders since the last one, at the customer's historical order rate.
    "log1p(recency_days * order_days / (greatest(tenure_days - recency_days, 0) + 120))",
]
# Smooth with 90 extra days so that a new customer's first order doesn't inflate its daily rate.
DAILY_REVENUE = "greatest(revenue, 0) / (tenure_days + 90)"


def churn_prediction(sales: DataFrame, cutoff: date) -> DataFrame:
    """Predict each recently active customer's probability of no orders in the next six months."""
    current, examples = _build_customer_snapshots(
        _aggregate_daily_revenue(sales, cutoff), cutoff
    )
    probability = _fit_churn_model(examples).alias("churn_probability")
    return current.select("customer_name", "recency_days", probability, "churned")


def customer_value_forecast(sales: DataFrame, cutoff: date) -> DataFrame:
    """Forecast each recently active customer's revenue for the six months after ``cutoff``.

    Total revenue is projected first, accounting for seasonality and growth. The share that has
    historically come from recently active customers is then allocated among them, in proportion
    to their daily revenue times their retention probability.
    """
    daily_revenue = materialize(_aggregate_daily_revenue(sales, cutoff))
    current, examples = _build_customer_snapshots(daily_revenue, cutoff)
    monthly_rows = (
        daily_revenue.filter("month <= 0")
        .groupBy("month")
        .agg(sum_or_zero("amount"))
        .collect()
    )
    totals = {month: max(float(revenue), 0) for month, revenue in sorted(monthly_rows)}
    projected = sum(
        totals[month] * sum(weights)
        for month, weights in compute_projection_weights(totals).items()
    )

    allocation_weight = F.expr(DAILY_REVENUE) * (1 - _fit_churn_model(examples))
    (total_weight,) = current.agg(F.sum(allocation_weight)).first()
    scale = (
        projected * _returning_revenue_share(examples, totals) / total_weight
        if total_weight
        else 0.0
    )
    return current.select(
        "customer_name",
        "last_year_revenue",
        (allocation_weight * scale).alias("predicted_revenue"),
        "actual_revenue",
    )


def _aggregate_daily_revenue(sales: DataFrame, cutoff: date) -> DataFrame:
    """Sum ``amount`` by known customer and day, adding a ``month`` offset (0 ends at the cutoff)."""
    day = F.col("order_date")
    forecast_start = F.date_add(F.lit(cutoff), 1)
    months = F.months_between(
        F.trunc(day, "month"), F.trunc(forecast_start, "month")
    ).cast("int")
    return (
        sales.filter(is_known("customer_name"))
        .groupBy("customer_name", day)
        .agg(sum_amount("total_amount").alias("amount"))
        .withColumn(
            "month", months + (day >= F.add_months(forecast_start, months)).cast("int")
        )
    )


def _build_customer_snapshots(
    daily_revenue: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Return current and historical snapshots of recently active customers' features and labels.

    Half year 0 ends at the cutoff. A customer gets a snapshot at the end of each half year in
    which it ordered, and of the following one. ``seen_from`` is the snapshot's half year.
    """
    day = F.col("order_date")
    period = F.col("half")
    snapshot_period = F.col("seen_from")

    def period_end(offset: Column) -> Column:
        return F.date_sub(
            F.add_months(F.date_add(F.lit(cutoff), 1), offset * HORIZON_MONTHS), 1
        )

    def decay_weight(event_date: Column, as_of_period: Column) -> Column:
        return F.exp(F.datediff(event_date, period_end(as_of_period)) / LOOKBACK_DAYS)

    period_stats = (
        daily_revenue.withColumn(
            "half", F.ceil(F.col("month") / HORIZON_MONTHS).cast("int")
        )
        .groupBy("customer_name", period)
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.count("*").alias("days"),
            sum_or_zero("amount").alias("amount"),
            F.sum(decay_weight(day, period)).alias("faded_days"),
            F.zeroifnull(F.sum(decay_weight(day, period) * F.col("amount"))).alias(
                "faded_amount"
            ),
        )
    )
    is_past = period <= snapshot_period
    in_last_year = period.between(snapshot_period - 1, snapshot_period)
    in_horizon = period == snapshot_period + 1
    decay = F.when(is_past, decay_weight(period_end(period), snapshot_period))
    recency = F.datediff(
        period_end(snapshot_period), F.max(F.when(is_past, F.col("last_day")))
    )
    snapshots = materialize(
        period_stats.groupBy("customer_name")
        .agg(F.collect_list(F.struct(*period_stats.columns[1:])).alias("halves"))
        .selectExpr(
            "*",
            "explode(array_union(halves.half, transform(halves, h -> h.half + 1))) seen_from",
        )
        .filter(snapshot_period <= 0)
        .select("customer_name", snapshot_period, F.inline("halves"))
        .groupBy("customer_name", snapshot_period)
        .agg(
            recency.alias("recency_days"),
            (
                LOOKBACK_DAYS * (1 - decay_weight(F.min("first_day"), snapshot_period))
            ).alias("tenure_days"),
            F.sum(decay * F.col("faded_days")).alias("order_days"),
            F.sum(decay * F.col("faded_amount")).alias("revenue"),
            F.sum(F.when(in_last_year, F.col("days"))).alias("last_year_order_days"),
            sum_or_zero(F.when(in_last_year, F.col("amount"))).alias(
                "last_year_revenue"
            ),
            sum_or_zero(F.when(in_horizon, F.col("amount"))).alias("actual_revenue"),
            (F.count_if(in_horizon) == 0).alias("churned"),
        )
    )
    season_weight = F.when(snapshot_period % 2 == 0, 1).otherwise(OFF_SEASON_WEIGHT)
    weight = (
        season_weight
        * F.pow(F.lit(EXAMPLE_DECAY), -1 - snapshot_period)
        / OFF_SEASON_WEIGHT
    )
    return snapshots.filter(snapshot_period == 0), snapshots.filter(
        snapshot_period < 0
    ).withColumn("weight", weight)


def _fit_churn_model(examples: DataFrame) -> Column:
    """Fit a logistic regression and return the churn probability as a column expression.

    Falls back to a smoothed churn rate if either class is absent from the training data.
    """
    total_count, churned_count = examples.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if churned_count in (0, total_count):
        return F.lit((churned_count + 1) / (total_count + 2))
    features = [F.expr(feature) for feature in CHURN_FEATURES]
    training = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("churned").cast("double").alias("label"),
        "weight",
    )
    model = LogisticRegression(regParam=0.002, tol=1e-5, weightCol="weight").fit(
        training
    )
    terms = (
        feature * float(coef) for feature, coef in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _returning_revenue_share(examples: DataFrame, totals: dict[int, float]) -> float:
    """Estimate the share of a half year's revenue that comes from previously active customers."""
    snapshot_totals = (
        examples.groupBy("seen_from", "weight").agg(F.sum("actual_revenue")).collect()
    )
    returning_revenue = total_revenue = 0.0
    for period, weight, revenue in sorted(snapshot_totals):
        months = range(period * HORIZON_MONTHS + 1, (period + 1) * HORIZON_MONTHS + 1)
        # Weight by prior-year revenue, since a snapshot with little sales history is uninformative.
        weight *= sum(
            totals.get(month, 0) for month in range(months.start - 12, months.start)
        )
        returning_revenue += weight * max(float(revenue), 0)
        total_revenue += weight * sum(totals.get(month, 0) for month in months)
    return returning_revenue / total_revenue if total_revenue else 1.0


def run_churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Predict which recently active customers will place no orders in the next six months."""
    return churn_prediction(read_sales(spark, data_dir), cutoff)


def run_customer_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Predict each recently active customer's revenue over the next six months."""
    return customer_value_forecast(read_sales(spark, data_dir), cutoff)
