"""Sales breakdowns by country, product line, status and time, beyond the standard reports."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import month_index, sales_month
from orderloom.functions.money import (
    MONEY_TYPE,
    growth_percentage,
    percentage,
    sum_amount,
)
from orderloom.operators.groups import (
    ranking_order,
    previous_value,
    rank_by,
    share_of_total,
    top_k,
)
from orderloom.operators.joins import null_safe_join, union_all
from orderloom.operators.running import order_statistics, quantile_position
from orderloom.session import materialize
from orderloom.sources.datasets import read_sales

# Maps each cube dimension to its bit in the ``rolled_up`` grouping ID (set when rolled up).
CUBE_DIMENSIONS = {"sales_month": 8, "product_line": 4, "country": 2, "status": 1}
PERCENTILES = {"p25": 25, "p50": 50, "p75": 75, "p90": 90, "p99": 99, "max_value": 100}


def sales_cube(sales: DataFrame) -> DataFrame:
    """Compute totals and exact distinct counts for all 16 grouping sets of ``CUBE_DIMENSIONS``.

    A plain ``cube`` with two distinct counts would shuffle 48 copies of each line. Instead, sums
    are rolled up from the base (finest-grain) cells. Each order and customer is shuffled once with
    its set of base cells, which is bounded by the size of the cube. After the shuffle, that set is
    expanded to the distinct IDs of all cells it contributes to.
    """
    base_cell = F.struct(*CUBE_DIMENSIONS)
    lines = sales.withColumn("sales_month", sales_month())

    def count_distinct_per_cell(column: str, output_column: str) -> DataFrame:
        return (
            lines.dropna(subset=column)
            .groupBy(column)
            .agg(F.collect_set(base_cell).alias("finest"))
            .select(
                F.explode(F.array_distinct(_cell_ids(F.col("finest")))).alias("cell_id")
            )
            .groupBy("cell_id")
            .agg(F.count("*").alias(output_column))
        )

    grouping_columns = (
        F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name)).alias(name)
        for name, bit in CUBE_DIMENSIONS.items()
    )
    cells = (
        lines.groupBy(*CUBE_DIMENSIONS)
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            sum_amount("total_amount").alias("revenue"),
        )
        .select(
            "*",
            F.posexplode(_cell_ids(F.array(base_cell))).alias("rolled_up", "cell_id"),
        )
        .groupBy("cell_id", "rolled_up", *grouping_columns)
        .agg(
            F.sum("lines").alias("total_lines"),
            F.sum("units").alias("total_units"),
            sum_amount("revenue").alias("total_revenue"),
        )
        .withColumn("namesakes", F.count("*").over(Window.partitionBy("cell_id")))
        .filter(
            "assert_true(namesakes = 1, 'two cells of the cube have the same id') IS NULL"
        )
    )
    return (
        cells.join(count_distinct_per_cell("order_number", "total_orders"), "cell_id")
        .join(count_distinct_per_cell("customer_name", "customers"), "cell_id", "left")
        .select(
            "rolled_up",
            *CUBE_DIMENSIONS,
            "total_lines",
            "total_orders",
            F.zeroifnull("customers").alias("unique_customers"),
            "total_units",
            "total_revenue",
        )
    )


def _cell_ids(base_cells: Column) -> Column:
    """Expand each base cell in an array to its 16 cube cell IDs, ordered by ``rolled_up``.

    An ID is the XOR of the 64-bit hashes of the dimension values that are not rolled up.
    """

    def hash_dimensions(cell: Column) -> Column:
        return F.struct(
            *(
                F.xxhash64(F.lit(name), F.isnull(cell[name]), cell[name]).alias(name)
                for name in CUBE_DIMENSIONS
            )
        )

    def build_id(hashes: Column, mask: int) -> Column:
        active_hashes = (
            hashes[name] for name, bit in CUBE_DIMENSIONS.items() if not mask & bit
        )
        return reduce(
            lambda acc, x: acc.bitwiseXOR(x), active_hashes, F.lit(0).cast("bigint")
        )

    def build_all_ids(hashes: Column) -> Column:
        return F.array(
            *(build_id(hashes, mask) for mask in range(2 ** len(CUBE_DIMENSIONS)))
        )

    return F.flatten(
        F.transform(F.transform(base_cells, hash_dimensions), build_all_ids)
    )


def segment_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue, growth and year-to-date revenue by country and product line.

    ``previous_revenue`` comes from the most recent earlier month with sales; ``year_ago_revenue``
    comes from exactly twelve months earlier.
    """
    segment_keys = ["country", "product_line"]
    month_window = Window.partitionBy(*segment_keys).orderBy(month_index("sales_month"))
    ytd_window = Window.partitionBy(*segment_keys, F.year("sales_month")).orderBy(
        "sales_month"
    )
    revenue = F.col("revenue")
    return (
        sales.groupBy(*segment_keys, sales_month())
        .agg(sum_amount("total_amount").alias("revenue"))
        .withColumns(
            {
                "previous_revenue": F.lag(revenue).over(month_window),
                "year_ago_revenue": F.max(revenue).over(
                    month_window.rangeBetween(-12, -12)
                ),
            }
        )
        .select(
            *segment_keys,
            "sales_month",
            revenue,
            "previous_revenue",
            growth_percentage(revenue, F.col("previous_revenue")).alias(
                "growth_percentage"
            ),
            "year_ago_revenue",
            growth_percentage(revenue, F.col("year_ago_revenue")).alias(
                "year_growth_percentage"
            ),
            F.sum(revenue)
            .over(ytd_window)
            .cast(MONEY_TYPE)
            .alias("year_to_date_revenue"),
        )
    )


def rolling_sales(sales: DataFrame, days: int = 30) -> DataFrame:
    """Compute revenue, orders and customers over the trailing ``days``, by country and order date.

    Distinct counts are running sums of +1/-1 deltas as values enter and leave the window. This
    avoids replicating each line for every day it counts toward, or collecting sets of customers.
    """
    lines = sales.withColumn("day", F.unix_date("order_date").cast("bigint"))

    def build_count_deltas(column: str, output_column: str) -> DataFrame:
        entity_window = Window.partitionBy("country", column).orderBy("day")
        return (
            lines.select("country", "day", column)
            .dropna(subset=column)
            .distinct()
            .withColumn(
                "gone", F.least(F.lead("day").over(entity_window), F.col("day") + days)
            )
            .selectExpr(
                "country", f"stack(2, day, 1, gone, -1) AS (day, {output_column})"
            )
        )

    metric_dfs = [
        lines.select("country", "day", "order_date", "total_amount"),
        build_count_deltas("order_number", "orders"),
        build_count_deltas("customer_name", "customers"),
    ]
    running_window = Window.partitionBy("country").orderBy("day")
    rolling_revenue = F.sum("day_revenue").over(
        running_window.rangeBetween(1 - days, 0)
    )
    return (
        union_all(*metric_dfs)
        .groupBy("country", "day")
        .agg(
            F.max("order_date").alias("order_date"),
            sum_amount("total_amount").alias("day_revenue"),
            F.sum("orders").alias("orders"),
            F.sum("customers").alias("customers"),
        )
        .select(
            "country",
            "order_date",
            "day_revenue",
            rolling_revenue.cast(MONEY_TYPE).alias(f"revenue_{days}d"),
            F.sum("orders").over(running_window).alias(f"orders_{days}d"),
            F.zeroifnull(F.sum("customers").over(running_window)).alias(
                f"customers_{days}d"
            ),
        )
        .dropna(subset="order_date")
    )


def top_products_per_country(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by revenue per country and year, with their revenue shares.

    Spark limits each task to ``k`` products per market before the ranking shuffle, and
    distinct orders are counted only for the top products.
    """
    market_keys = ["country", "sales_year"]
    product_keys = [*market_keys, "product_code"]
    lines = sales.withColumn("sales_year", F.year("order_date"))
    rank_window = Window.partitionBy(*market_keys).orderBy(
        F.desc("total_revenue"), "product_code"
    )
    top_products = materialize(
        lines.dropna(subset="total_amount")
        .groupBy(*product_keys)
        .agg(sum_amount("total_amount").alias("total_revenue"))
        .withColumn("row_position", F.row_number().over(rank_window))
        .filter(F.col("row_position") <= k)
    )
    order_counts = (
        null_safe_join(lines, top_products, product_keys)
        .groupBy(*market_keys, "row_position", "product_code", "total_revenue")
        .agg(F.count_distinct("order_number").alias("times_ordered"))
    )
    totals = lines.groupBy(*market_keys).agg(
        sum_amount("total_amount").alias("market_revenue")
    )
    return null_safe_join(order_counts, totals, market_keys).select(
        *market_keys,
        "row_position",
        "product_code",
        "times_ordered",
        "total_revenue",
        percentage("total_revenue", "market_revenue").alias("revenue_percentage"),
    )


def order_value_percentiles(sales: DataFrame) -> DataFrame:
    """Compute exact order value percentiles per country, without interpolation."""
    value_counts = materialize(
        sales.dropna(subset="total_amount")
        .groupBy("country", "order_number")
        .agg(sum_amount("total_amount").alias("order_value"))
        .groupBy("country", "order_value")
        .agg(F.count("*").alias("weight"))
    )
    positions = {
        name: quantile_position(percent, 100) for name, percent in PERCENTILES.items()
    }
    percentiles = order_statistics(value_counts, ["country"], "order_value", positions)
    return percentiles.withColumnRenamed("size", "total_orders")


def _aggregate_revenue_by(sales: DataFrame, column: str) -> DataFrame:
    return sales.groupBy(column).agg(
        F.count("*").alias("total_lines"),
        sum_amount("total_amount").alias("total_revenue"),
    )


def run_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals for every combination of month, product line, country and status."""
    return sales_cube(read_sales(spark, data_dir))


def run_segment_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and yearly growth and year-to-date revenue by country and product line."""
    return segment_growth(read_sales(spark, data_dir))


def run_rolling_30_day_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 30-day revenue, orders and active customers per country."""
    return rolling_sales(read_sales(spark, data_dir))


def run_top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per country and year."""
    return top_products_per_country(read_sales(spark, data_dir))


def run_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order value percentiles per country."""
    return order_value_percentiles(read_sales(spark, data_dir))


def run_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue share by status, showing how much is still open, returned or cancelled."""
    return (
        _aggregate_revenue_by(read_sales(spark, data_dir), "status")
        .withColumn("revenue_percentage", share_of_total("total_revenue"))
        .orderBy(*ranking_order("total_revenue", ["status"]))
    )


def run_monthly_unit_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month growth in units sold, which excludes price effects."""
    return (
        read_sales(spark, data_dir)
        .groupBy(sales_month())
        .agg(F.sum("quantity").alias("units"))
        .withColumn("previous_units", previous_value("units", "sales_month"))
        .withColumn(
            "growth_percentage",
            growth_percentage(F.col("units"), F.col("previous_units")),
        )
        .orderBy("sales_month")
    )


def run_country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by revenue; ties share a rank."""
    return (
        _aggregate_revenue_by(read_sales(spark, data_dir), "country")
        .withColumn("revenue_rank", rank_by("total_revenue"))
        .orderBy(*ranking_order("total_revenue", ["country"]))
    )


def run_largest_orders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` orders by revenue (ten by default)."""
    orders = _aggregate_revenue_by(read_sales(spark, data_dir), "order_number").dropna()
    return top_k(orders, "total_revenue", ["order_number"], k)
