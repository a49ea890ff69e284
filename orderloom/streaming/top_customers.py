"""Streaming top-k customers by revenue, computed from incoming staged rows."""

from collections.abc import Iterator
from decimal import Decimal
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.money import MONEY_TYPE, cents, ratio
from orderloom.operators.dedup import keep_last
from orderloom.operators.groups import top_k
from orderloom.operators.joins import union_all
from orderloom.operators.validation import filter_valid_rows
from orderloom.plans.reports import CUSTOMER_KEY
from orderloom.schema import BUSINESS_KEY
from orderloom.sources.datasets import read_staged
from orderloom.sources.store import Store, Transaction
from orderloom.streaming.runner import replay, start_job
from orderloom.streaming.state import with_line_state

TOP_CUSTOMERS = "top_customers"
_METRIC_COLUMNS = ["units", "lines_with_units", "cents", "lines_with_cents"]
_DELTAS_SCHEMA = """
    order_number long, customer_name string, country string, first_line long,
    units long, lines_with_units long, cents long, lines_with_cents long
"""


def start_top_customers(
    staged: DataFrame, output: Store, k: int = 10, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``top_customers`` from the first valid row of each order line.

    The state holds the lines and orders seen so far and every customer's totals, so a customer
    who enters the top k later has complete metrics. Revenue never decreases, so only the current
    top k and the updated customers need to be ranked.
    """
    lines_df = filter_valid_rows(staged).select(
        *BUSINESS_KEY,
        "stage_id",
        *CUSTOMER_KEY,
        F.zeroifnull("quantity").alias("units"),
        F.isnotnull("quantity").cast("int").alias("lines_with_units"),
        F.zeroifnull(cents("total_amount")).alias("cents"),
        F.isnotnull("total_amount").cast("int").alias("lines_with_cents"),
    )
    revenue = (F.col("cents") * Decimal("0.01")).cast(MONEY_TYPE)
    is_delta = F.isnotnull("first_line")
    totals_df = (
        with_line_state(
            lines_df, _deduplicate_lines, _aggregate_new_lines, _DELTAS_SCHEMA
        )
        # To count distinct orders, add a marker row (null first_line) per delta, then deduplicate.
        .withColumn("first_line", F.explode(F.array("first_line", F.lit(None))))
        .dropDuplicates(["order_number", *CUSTOMER_KEY, "first_line"])
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.count_if(~is_delta).alias("orders"),
            *(
                F.sum(F.when(is_delta, F.col(name))).alias(name)
                for name in _METRIC_COLUMNS
            ),
        )
        .where("lines_with_cents > 0")
        .select(
            *CUSTOMER_KEY,
            F.col("orders").alias("total_orders"),
            F.expr("IF(lines_with_units > 0, units, NULL) AS total_units_purchased"),
            revenue.alias("total_revenue"),
            ratio(revenue, "lines_with_cents").alias("avg_order_line_value"),
            ratio(revenue, "orders").alias("avg_order_value"),
        )
    )
    return start_job(
        TOP_CUSTOMERS,
        totals_df,
        output.begin,
        partial(_update_top_customers, k=k),
        every,
        "update",
    )


def _deduplicate_lines(lines: pd.DataFrame) -> pd.DataFrame:
    return lines.sort_values("stage_id").drop_duplicates(BUSINESS_KEY)


def _aggregate_new_lines(counted: dict, lines: Iterator[tuple]) -> Iterator[tuple]:
    """Mark unseen lines as counted and yield their metric deltas per order and customer."""
    first_rows, lines_by_order = {}, {}
    for order, line, stage_id, *row in lines:
        if (order, line) not in counted and stage_id <= first_rows.get(
            (order, line), [stage_id]
        )[0]:
            first_rows[order, line] = stage_id, *row
    counted.update(dict.fromkeys(first_rows))
    for (order, line), (_, name, country, *metrics) in first_rows.items():
        lines_by_order.setdefault((order, name, country), []).append((line, *metrics))
    for order, new_lines in lines_by_order.items():
        line_numbers, *metrics = zip(*new_lines)
        yield *order, min(line_numbers), *map(sum, metrics)


def _update_top_customers(change: Transaction, gaining: DataFrame, k: int) -> None:
    current_top_df = change.read_or_empty(TOP_CUSTOMERS, like=gaining).withColumn(
        "is_new", F.lit(False)
    )
    candidates_df = union_all(current_top_df, gaining.withColumn("is_new", F.lit(True)))
    latest_df = keep_last(candidates_df, CUSTOMER_KEY, ["is_new"]).drop("is_new")
    change.replace(TOP_CUSTOMERS, top_k(latest_df, "total_revenue", CUSTOMER_KEY, k))


def run_stream_top_customers(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Stream the staged rows and return the top ``k`` customers by revenue."""
    output = Store.scratch(spark)
    start_query = partial(start_top_customers, output=output, k=k)
    replay(read_staged(spark, data_dir), "stage_id", start_query)
    return top_k(output.read(TOP_CUSTOMERS), "total_revenue", CUSTOMER_KEY, k)
