"""Impute missing deal sizes using amount thresholds learned from labelled order lines."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.sources.datasets import CUTOFF_DATE, read_sales

DEAL_SIZES = ["Small", "Medium", "Large"]

# Log-scale bins, 0.05% wide: fewer than 75,000 cover every amount that the table can store.
_AMOUNT_BIN = "floor(signum(total_amount) * log1p(abs(total_amount)) * 2000)"


def impute_deal_sizes(sales: DataFrame, cutoff: date) -> DataFrame:
    """Predict a deal size for each line with an amount, training on labels up to ``cutoff``.

    The model is the pair of amount thresholds that minimises misclassifications across the three
    sizes. ``line_role`` is ``train``, ``test`` (labelled, after the cutoff) or ``impute``.
    """
    is_labelled = F.col("deal_size").isin(DEAL_SIZES)
    role = (
        F.when(is_labelled & (F.col("order_date") <= cutoff), "train")
        .when(is_labelled, "test")
        .otherwise("impute")
    )
    lines = sales.dropna(subset="total_amount").select(
        "id", "deal_size", role.alias("line_role"), F.expr(_AMOUNT_BIN).alias("bin")
    )
    histogram = (
        lines.filter("line_role = 'train'")
        .groupBy("bin")
        .agg(*(F.count_if(F.col("deal_size") == size) for size in DEAL_SIZES))
        .collect()
    )
    predicted = F.lit(None).cast("string")
    if histogram:
        medium_threshold, large_threshold = _find_best_thresholds(
            np.array(sorted(histogram))
        )
        small, medium, large = DEAL_SIZES
        predicted = (
            F.when(F.col("bin") >= large_threshold, large)
            .when(F.col("bin") >= medium_threshold, medium)
            .otherwise(small)
        )
    return lines.withColumn("predicted_deal_size", predicted).drop("bin")


def _find_best_thresholds(histogram: np.ndarray) -> tuple[float, float]:
    """Return the Medium and Large thresholds, given sorted rows of a bin and its counts by size."""
    bins = histogram[:, 0]
    thresholds = np.r_[-np.inf, (bins[:-1] + bins[1:]) / 2, np.inf]
    cum_small, cum_medium, cum_large = np.vstack(
        [[0, 0, 0], histogram[:, 1:].cumsum(axis=0)]
    ).T
    lower_gain = cum_small - cum_medium
    upper_gain = cum_medium - cum_large
    upper_idx = np.argmax(np.maximum.accumulate(lower_gain) + upper_gain)
    return float(thresholds[np.argmax(lower_gain[: upper_idx + 1])]), float(
        thresholds[upper_idx]
    )


def run_deal_size_imputation(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Predict a deal size for every line that has an amount."""
    return impute_deal_sizes(read_sales(spark, data_dir), cutoff)
