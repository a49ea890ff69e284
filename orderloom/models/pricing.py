"""Price index and price elasticity, from regressions with product fixed effects."""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import month_index, sales_month
from orderloom.sources.datasets import read_sales


def monthly_price_index(sales: DataFrame, base_month: date) -> DataFrame:
    """Compute a monthly price index, with ``base_month`` at 100, controlling for product mix.

    This is the exact least-squares fit of log price on product and month fixed effects. Spark
    eliminates the product effects, which leaves one equation per month to solve. The index is
    null for months that aren't connected to the base month through shared products.
    """
    priced_lines = sales.filter("unit_price > 0")
    effects = _solve_month_effects(
        _build_normal_equations(priced_lines), base_month.year * 12 + base_month.month
    )
    effect_map = F.map_from_arrays(F.lit(list(effects)), F.lit(list(effects.values())))
    effect = F.try_element_at(effect_map, month_index("sales_month"))
    return (
        priced_lines.groupBy(sales_month())
        .agg(F.count("*").alias("priced_lines"))
        .withColumn("price_index", F.exp(effect) * 100)
        .orderBy("sales_month")
    )


def _build_normal_equations(priced_lines: DataFrame) -> pa.Table:
    """Build the normal equations for the month effects in sparse coordinate format.

    ``weight`` is the coefficient at row ``month`` and column ``other``; ``target`` holds the
    right-hand side on the diagonal entries. The number of months bounds both the per-product
    arrays and the result, regardless of input size. Each task computes a batch's contribution
    to the equations with one matrix multiplication.
    """

    # Nested so that it is pickled by value when sent to the executors.
    def compute_partial_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            product_idx = batch["cells"].value_parent_indices().to_numpy()
            month, line_counts, log_sums = (
                field.to_numpy() for field in batch["cells"].flatten().flatten()
            )
            months, month_idx = np.unique(month, return_inverse=True)
            counts = np.zeros((batch.num_rows, len(months)))
            counts[product_idx, month_idx] = line_counts
            product_counts = counts.sum(axis=1)
            weights = np.diag(counts.sum(axis=0)) - counts.T @ (
                counts / product_counts[:, None]
            )
            mean_log_price = np.bincount(product_idx, log_sums) / product_counts
            targets = np.diag(
                np.bincount(
                    month_idx, log_sums - line_counts * mean_log_price[product_idx]
                )
            )
            i, j = np.nonzero(weights)
            yield pa.record_batch(
                [months[i], months[j], weights[i, j], targets[i, j]],
                ["month", "other", "weight", "target"],
            )

    return (
        priced_lines.groupBy("product_code", month_index("order_date").alias("month"))
        .agg(F.count("*").alias("lines"), F.sum(F.ln("unit_price")).alias("logs"))
        .groupBy("product_code")
        .agg(F.collect_list(F.struct("month", "lines", "logs")).alias("cells"))
        .select("cells")
        .mapInArrow(
            compute_partial_equations,
            "month int, other int, weight double, target double",
        )
        .groupBy("month", "other")
        .agg(F.sum("weight").alias("weight"), F.sum("target").alias("target"))
        .toArrow()
    )


def _solve_month_effects(equations: pa.Table, base_index: int) -> dict[int, float]:
    """Solve for the effect of each month connected to ``base_index``, whose effect is zero."""
    month, other_month, weight, target = (
        column.to_numpy() for column in equations.columns
    )
    connected = np.array([base_index])
    while len(
        reachable := np.union1d(connected, other_month[np.isin(month, connected)])
    ) > len(connected):
        connected = reachable
    unknowns = connected[connected != base_index]
    mask = np.isin(month, unknowns) & np.isin(other_month, unknowns)
    row_idx = np.searchsorted(unknowns, month[mask])
    col_idx = np.searchsorted(unknowns, other_month[mask])
    matrix = np.zeros((len(unknowns), len(unknowns)))
    matrix[row_idx, col_idx] = weight[mask]
    effects = np.linalg.solve(matrix, np.bincount(row_idx, target[mask], len(unknowns)))
    return {base_index: 0.0, **dict(zip(unknowns.tolist(), effects.tolist()))}


def price_elasticity(sales: DataFrame) -> DataFrame:
    """Estimate the within-product slope of log quantity on log effective price per product line.

    The elasticity is null if no product's price varies.
    """
    log_price = F.ln(F.col("total_amount").cast("double") / F.col("quantity"))
    line_count = F.count("*")
    return (
        sales.filter("quantity > 0 AND total_amount > 0")
        .select(
            "product_line",
            "product_code",
            log_price.alias("x"),
            F.ln("quantity").alias("y"),
        )
        .groupBy("product_line", "product_code")
        .agg(
            line_count.alias("lines"),
            (F.var_pop("x") * line_count).alias("xx"),
            (F.covar_pop("x", "y") * line_count).alias("xy"),
        )
        .groupBy("product_line")
        .agg(
            F.sum("lines").alias("lines_used"),
            F.count("*").alias("products"),
            F.when(F.sum("xx") >= 1e-9, F.sum("xy") / F.sum("xx")).alias("elasticity"),
        )
    )


def run_monthly_price_index(
    spark: SparkSession, data_dir: str, base_month: date = date(2021, 1, 1)
) -> DataFrame:
    """Measure monthly price changes, controlling for product mix."""
    return monthly_price_index(read_sales(spark, data_dir), base_month)


def run_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each product line."""
    return price_elasticity(read_sales(spark, data_dir))
