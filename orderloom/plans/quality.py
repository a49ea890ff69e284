"""Data quality checks beyond the sales table's constraints, and product line imputation."""

import math
import operator
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType

from orderloom.functions.dates import sales_month
from orderloom.functions.money import percentage, sum_amount, sum_or_zero
from orderloom.functions.text import is_known, known
from orderloom.operators.joins import lookup, filter_by_keys, union_all
from orderloom.operators.sequences import fill_from_nearest_row
from orderloom.schema import DEFAULTS
from orderloom.session import materialize
from orderloom.sources.datasets import read_sales

# SQL predicate for each expectation. Rows where the predicate is null are not checked.
EXPECTATIONS = {
    "amounts_present": "isnotnull(quantity) AND isnotnull(unit_price) AND isnotnull(total_amount)",
    "amount_matches": "abs(total_amount - quantity * unit_price) <= 0.01",
    "customer_known": f"(customer_name <> '{DEFAULTS['customer_name']}') IS TRUE",
    "product_line_known": f"(product_line <> '{DEFAULTS['product_line']}') IS TRUE",
    "customer_trimmed": "customer_name = trim(customer_name)",
    "dated_before_load": "order_date <= date(created_at)",
}

# Order line columns that are hashed to detect duplicate orders.
FINGERPRINT_COLUMNS = [
    "order_date",
    "customer_name",
    "product_code",
    "quantity",
    "total_amount",
]

# Approximate limit on distinct values per task when profiling columns.
VALUES_PER_TASK = 2_000_000


def column_catalog(table: DataFrame) -> DataFrame:
    """Profile each column: null count, distinct count, min, max, mode and max string length.

    Exact value counts are computed for all columns together. To preserve native sort order, each
    data type has its own slot column, and values are cast to strings only after aggregation.
    """
    data_types = dict.fromkeys(field.dataType for field in table.schema)
    slots = {data_type: f"slot_{index}" for index, data_type in enumerate(data_types)}
    is_not_null = reduce(operator.or_, map(F.isnotnull, slots.values()))
    value = F.when(is_not_null, F.struct(*slots.values()))
    frequency = F.col("count")
    most_common = F.min_by(value, F.when(is_not_null, F.struct(-frequency, value)))
    string_value = F.col(slots[StringType()]) if StringType() in slots else F.lit(None)

    def format_value(value_struct: Column) -> Column:
        return F.coalesce(
            *(
                _as_text(value_struct[slot], data_type)
                for data_type, slot in slots.items()
            )
        )

    return (
        _value_counts(table, slots)
        .groupBy("column_no")
        .agg(
            F.get(F.lit(table.columns), "column_no").alias("column_name"),
            F.sum(F.when(~is_not_null, frequency)).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            format_value(F.min(value)).alias("min_value"),
            format_value(F.max(value)).alias("max_value"),
            format_value(most_common).alias("top_value"),
            F.zeroifnull(F.max(F.when(is_not_null, frequency))).alias("top_count"),
            F.max(F.length(string_value)).alias("max_length"),
        )
        .drop("column_no")
    )


def _value_counts(table: DataFrame, slots: dict[DataType, str]) -> DataFrame:
    """Count each value per ``column_no``. Null always gets a row, even if its count is zero."""
    column_indices = table.sparkSession.range(len(table.columns), numPartitions=1)
    return union_all(
        *(
            subset.groupBy(*subset.columns).count()
            for subset in _partition_cells(table, slots)
        ),
        column_indices.selectExpr("int(id) AS column_no", "0L AS count"),
    )


def _partition_cells(table: DataFrame, slots: dict[DataType, str]) -> list[DataFrame]:
    """Unpivot the table into subsets with disjoint values and bounded cardinality per task.

    Columns with too many distinct values for map-side aggregation are repartitioned according to
    the table's size. Their frequent values are excluded from the repartition to avoid skew.
    """
    cells = _unpivot_columns(table, slots, range(len(table.columns)))
    row_count = table.count()
    high_cardinality_indices = (
        _diverse_columns(table)
        if row_count * len(table.columns) > 2 * VALUES_PER_TASK
        else []
    )
    if not high_cardinality_indices:
        return [cells]
    candidate_cells = _unpivot_columns(table, slots, high_cardinality_indices)
    cell_hash = F.xxhash64(*cells.columns)
    num_partitions = math.ceil(
        row_count * len(high_cardinality_indices) / VALUES_PER_TASK
    )
    (hot_hashes,) = (
        candidate_cells.select(cell_hash.alias("code"))
        .freqItems(["code"], max(1 / num_partitions, 1e-4))
        .first()
    )
    needs_repartition = F.col("column_no").isin(
        high_cardinality_indices
    ) & ~cell_hash.isin(hot_hashes)
    return [
        cells.filter(~needs_repartition),
        candidate_cells.filter(needs_repartition).repartition(
            num_partitions, *cells.columns
        ),
    ]


def _diverse_columns(table: DataFrame) -> list[int]:
    """Return indices of the highest-cardinality columns to exclude so the rest fit in one task."""
    cardinalities = table.select(*map(F.approx_count_distinct, table.columns)).first()
    sorted_indices = sorted(range(len(cardinalities)), key=cardinalities.__getitem__)
    running_totals = accumulate(sorted(cardinalities))
    return [
        index
        for index, total in zip(sorted_indices, running_totals)
        if total > VALUES_PER_TASK
    ]


def _unpivot_columns(
    table: DataFrame, slots: dict[DataType, str], indices: Sequence[int]
) -> DataFrame:
    """Unpivot the given columns to one row per cell: ``column_no`` and the value in its slot."""

    def build_stack_args(index: int) -> str:
        field = table.schema[index]
        slot_exprs = (
            field.name if t == field.dataType else f"CAST(NULL AS {t.simpleString()})"
            for t in slots
        )
        return ", ".join([str(index), *slot_exprs])

    stacked = table.selectExpr(
        f"stack({len(indices)}, {', '.join(map(build_stack_args, indices))})"
    )
    return stacked.toDF("column_no", *slots.values())


def _as_text(value: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, TimestampNTZType):
        return value.cast("string")
    # Avoid date_format: it converts via the session time zone, which shifts times in a DST gap.
    seconds = F.lpad(F.extract(F.lit("SECOND"), value).cast("string"), 9, "0")
    return F.concat(
        F.substring_index(value.cast("string"), ":", 2), F.lit(":"), seconds
    )


def quality_suite(
    sales: DataFrame, expectations: dict[str, str] = EXPECTATIONS
) -> DataFrame:
    """Evaluate all expectations in one scan. Each passes if at most 1% of checked rows fail."""
    result_exprs = ", ".join(
        f"""struct('{name}' AS expectation, count({name}) AS rows_checked,
                   count_if(NOT {name}) AS rows_failed,
                   min(id) FILTER (WHERE NOT {name}) AS first_failed_id)"""
        for name in expectations
    )
    return (
        sales.selectExpr(
            "id",
            *(f"{predicate} AS {name}" for name, predicate in expectations.items()),
        )
        .selectExpr(f"array({result_exprs}) AS results")
        .select(F.inline("results"))
        .select(
            "expectation",
            "rows_checked",
            "rows_failed",
            percentage("rows_failed", "rows_checked").alias("failed_percentage"),
            F.expr("rows_failed * 100 <= rows_checked AS passed"),
            "first_failed_id",
        )
    )


def inconsistent_orders(sales: DataFrame) -> DataFrame:
    """Find orders with line number gaps or conflicting dates, known customers or known countries.

    Conflicts are detected by comparing min and max, so distinct counts run only on flagged orders.
    """
    attributes = {
        "order_dates": F.col("order_date"),
        "customers": known("customer_name"),
        "countries": known("country"),
    }
    # Pack line numbers into 64-bit bitmaps so that most orders shuffle as a single row.
    line_bitmaps = sales.groupBy(
        "order_number", F.shiftright("order_line_number", 6)
    ).agg(
        F.count("*").alias("lines"),
        F.max("order_line_number").alias("last_line"),
        F.expr(
            "bit_or(IF(order_line_number > 0, 1L << (order_line_number % 64), 0)) AS present"
        ),
        *(F.min(value).alias(f"least_{name}") for name, value in attributes.items()),
        *(F.max(value).alias(f"greatest_{name}") for name, value in attributes.items()),
    )
    has_conflict = " OR ".join(
        f"min(least_{name}) < max(greatest_{name})" for name in attributes
    )
    orders = line_bitmaps.groupBy("order_number").agg(
        F.sum("lines").alias("line_count"),
        F.expr(
            "greatest(max(last_line), 0) - sum(bit_count(present)) AS missing_lines"
        ),
        F.expr(has_conflict).alias("disagrees"),
    )
    flagged_orders = materialize(orders.filter("disagrees OR missing_lines > 0"))
    distinct_counts = (
        filter_by_keys(sales, flagged_orders, ["order_number"])
        .groupBy("order_number")
        .agg(
            *(F.count_distinct(value).alias(name) for name, value in attributes.items())
        )
    )
    return flagged_orders.join(distinct_counts, "order_number").select(
        "order_number", "line_count", *attributes, "missing_lines"
    )


def find_duplicate_orders(sales: DataFrame) -> DataFrame:
    """Find orders that duplicate the lines of a lower-numbered order and so inflate revenue.

    An order's fingerprint is its line count and two sums of 64-bit hashes of its lines. The sums
    are independent of row order and allow map-side aggregation, so lines are never collected per
    order. Even with a trillion orders, the probability of any collision is below 1e-14.
    """
    hash_inputs = [
        column for name in FINGERPRINT_COLUMNS for column in (F.isnull(name), name)
    ]
    orders = materialize(
        sales.groupBy("order_number").agg(
            *(
                F.sum(
                    F.xxhash64(F.lit(name), *hash_inputs).cast("decimal(19,0)")
                ).alias(name)
                for name in ("first_hash", "second_hash")
            ),
            F.count("*").alias("line_count"),
            sum_amount("total_amount").alias("order_revenue"),
        )
    )
    fingerprint_key = ["first_hash", "second_hash", "line_count"]
    original_orders = (
        orders.groupBy(*fingerprint_key)
        .agg(
            F.min("order_number").alias("original_order_number"),
            F.count("*").alias("entries"),
        )
        .filter("entries > 1")
    )
    return (
        lookup(orders, original_orders, fingerprint_key)
        .filter("order_number <> original_order_number")
        .select("order_number", "original_order_number", "line_count", "order_revenue")
    )


def repair_product_lines(sales: DataFrame) -> DataFrame:
    """Impute ``product_line`` for uncategorized rows by forward fill per product, then backfill."""
    fill_source = F.when(is_known("product_line"), F.struct("product_line", "id"))
    lines = sales.select("id", "product_code", "order_date", fill_source.alias("donor"))
    return fill_from_nearest_row(
        lines, ["product_code"], ["order_date", "id"], "donor"
    ).selectExpr(
        "id",
        "product_code",
        "order_date",
        "donor.product_line AS repaired_product_line",
        "donor.id AS donor_id",
    )


def late_loaded_sales(sales: DataFrame, grace_days: int = 7) -> DataFrame:
    """Summarize monthly order lines and revenue loaded more than ``grace_days`` after month end."""
    load_date = F.col("created_at").cast("date")
    is_late = F.datediff(load_date, F.last_day("order_date")) > grace_days
    revenue = sum_or_zero("total_amount")
    late_revenue = sum_or_zero(F.when(is_late, F.col("total_amount")))
    return (
        sales.groupBy(sales_month())
        .agg(
            F.count("*").alias("total_lines"),
            F.count_if(F.isnull("created_at")).alias("unstamped_lines"),
            F.count_if(is_late).alias("late_lines"),
            revenue.alias("total_revenue"),
            late_revenue.alias("late_revenue"),
            percentage(late_revenue, revenue).alias("late_percentage"),
            F.max(F.datediff(load_date, "order_date")).alias("max_delay_days"),
        )
        .orderBy("sales_month")
    )


def run_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the sales table for a data catalog."""
    return column_catalog(read_sales(spark, data_dir))


def run_sales_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the sales table against the default expectations."""
    return quality_suite(read_sales(spark, data_dir))


def run_inconsistent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with conflicting or missing lines."""
    return inconsistent_orders(read_sales(spark, data_dir))


def run_double_entered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders entered under a new order number."""
    return find_duplicate_orders(read_sales(spark, data_dir))


def run_repair_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the product line of uncategorized order lines."""
    return repair_product_lines(read_sales(spark, data_dir))


def run_late_loaded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving revenue, loaded after each month's reporting cutoff."""
    return late_loaded_sales(read_sales(spark, data_dir))
