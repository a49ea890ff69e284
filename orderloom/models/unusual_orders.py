"""Anomaly scores that compare each order with the same customer's other orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.dedup import keep_last
from orderloom.operators.joins import union_all
from orderloom.schema import DEFAULTS
from orderloom.session import materialize
from orderloom.sources.datasets import read_sales

SIGNALS = ["product", "quantity", "price"]
# Weight of the global prior in each customer's baseline, as a pseudo-count of orders.
PRIOR_WEIGHT = 5


def unusual_order_scores(sales: DataFrame) -> DataFrame:
    """Return one row per order, with a ``score`` in standard deviations and its ``main_reason``.

    The score combines three signals. ``product_z``: an unusually high share of lines with products
    absent from the customer's other orders. ``quantity_z``: unusually large or small quantities.
    ``price_z``: an unusually large deviation from a product's typical price.

    Baselines are leave-one-out and shrink towards the global statistics for customers with few
    orders. Lines with a null customer use the default name; an order with several customers gets
    its highest score.
    """
    orders = materialize(_order_signals(sales))
    global_stats = orders.agg(
        *(F.struct(F.avg(x), F.var_pop(x)).alias(x) for x in SIGNALS)
    ).first()
    customer_stats = materialize(
        orders.groupBy("customer_name").agg(*map(_habit, SIGNALS))
    )
    product_z, quantity_z, price_z = (
        _z_score(signal, *global_stats[signal]) for signal in SIGNALS
    )
    # The product signal needs other orders: in a customer's only order, every product is a one-off.
    has_other_orders = F.col("product_habit.orders") > 1
    z_scores = {
        "product_z": F.greatest(F.when(has_other_orders, product_z), F.lit(0)),
        "quantity_z": quantity_z,
        "price_z": F.greatest(price_z, F.lit(0)),
    }
    scored = (
        orders.join(customer_stats, "customer_name")
        .withColumns({name: F.round(z_score, 4) for name, z_score in z_scores.items()})
        .select("order_number", "customer_name", "order_date", *z_scores)
        .withColumn(
            "score", F.round(F.hypot("product_z", F.hypot("quantity_z", "price_z")), 4)
        )
    )
    top_signal = F.greatest(
        *(F.struct(F.abs(f"{x}_z"), F.lit(x).alias("name")) for x in SIGNALS)
    )
    return keep_last(scored, ["order_number"], ["score", "customer_name"]).withColumn(
        "main_reason", F.when(F.col("score") > 0, top_signal["name"])
    )


def _order_signals(sales: DataFrame) -> DataFrame:
    """Compute the three ``SIGNALS`` for each order and customer."""
    lines = sales.fillna({"customer_name": DEFAULTS["customer_name"]})
    log_price = F.log1p("unit_price")
    mean_log_prices = materialize(
        lines.groupBy("product_code").agg(F.avg(log_price).alias("typical"))
    )
    line_features = lines.join(mean_log_prices, "product_code").select(
        "order_number",
        "customer_name",
        "order_date",
        F.ln("quantity").alias("log_quantity"),
        F.abs(log_price - F.col("typical")).alias("price_gap"),
    )
    one_off_products = (
        lines.groupBy("customer_name", "product_code")
        .agg(
            F.min("order_number").alias("order_number"),
            F.max("order_number").alias("last_order"),
            F.count("*").alias("one_off_lines"),
        )
        .filter("order_number = last_order")
    )
    return (
        union_all(line_features, one_off_products)
        .groupBy("order_number", "customer_name")
        .agg(
            F.min("order_date").alias("order_date"),
            (F.zeroifnull(F.sum("one_off_lines")) / F.count("order_date")).alias(
                "product"
            ),
            F.avg("log_quantity").alias("quantity"),
            F.max("price_gap").alias("price"),
        )
    )


def _habit(signal: str) -> Column:
    """Aggregate a signal's count, sum and sum of squares for leave-one-out statistics."""
    value = F.col(signal)
    return F.struct(
        F.count(value).alias("orders"),
        F.sum(value).alias("total"),
        F.sum(value * value).alias("squares"),
    ).alias(f"{signal}_habit")


def _z_score(
    signal: str, overall_mean: float | None, overall_variance: float | None
) -> Column:
    """Return a signal's z-score against the customer's other orders, or zero if undefined."""
    if not overall_variance or overall_variance < 1e-12:
        return F.lit(0.0)
    value = F.col(signal)
    stats = F.col(f"{signal}_habit")
    weight = stats["orders"] - 1 + PRIOR_WEIGHT
    mean = (stats["total"] - value + PRIOR_WEIGHT * overall_mean) / weight
    prior_squares = PRIOR_WEIGHT * (overall_variance + overall_mean**2)
    mean_square = (stats["squares"] - value * value + prior_squares) / weight
    variance = F.greatest(mean_square - mean * mean, F.lit(overall_variance / 100))
    return F.zeroifnull((value - mean) / F.sqrt(variance))


def run_unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order by how unusual its products, quantities and prices are for its customer."""
    return unusual_order_scores(read_sales(spark, data_dir))
