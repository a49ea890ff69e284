"""Distribution drift between incoming and stored order lines, which cleaning rules don't detect.

Each side is scanned once and aggregated into value counts. Both distance metrics are computed from
only the values present in a month, so the stored values are never replicated per month.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import month_start
from orderloom.operators.cleaning import get_valid_lines
from orderloom.operators.dedup import keep_first
from orderloom.operators.joins import union_all
from orderloom.operators.running import with_running_totals
from orderloom.schema import BUSINESS_KEY
from orderloom.session import materialize, run_concurrently
from orderloom.sources.datasets import read_extract, read_sales

TEXT_COLUMNS = ["status", "product_code", "product_line", "country", "deal_size"]
NUMBER_COLUMNS = ["quantity", "unit_price", "total_amount"]

_REPORT_KEY = ["received_month", "column_name"]
_ROW_COUNT_COLUMNS = ["feed_rows", "stored_rows"]


def feed_drift(records: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute the ``distance`` between clean records and stored sales by arrival month and column.

    It ranges from 0 (identical distributions) to 1: total variation distance for categorical
    columns, and Kolmogorov-Smirnov distance for numeric ones. Stored nulls are ignored, and the
    distance is null if the stored column has no other values. ``unseen_rows`` counts the month's
    ``feed_rows`` whose category is absent from the stored column; it is null for numeric columns.
    """
    dated = records.withColumn(
        "received_month", month_start(F.col("received_at").cast("date"))
    )
    clean = keep_first(
        get_valid_lines(dated, ["row_id", "received_month"]), BUSINESS_KEY, ["row_id"]
    )
    feed, stored = run_concurrently(
        sales.sparkSession,
        lambda: materialize(_value_counts(clean, "feed_lines", "received_month")),
        lambda: materialize(_value_counts(sales, "stored_lines")),
    )
    stored_totals = stored.groupBy("column_name").agg(
        F.sum("stored_lines").alias("stored_rows")
    )
    feed_totals = feed.groupBy(*_REPORT_KEY).agg(F.sum("feed_lines").alias("feed_rows"))
    row_counts = feed_totals.join(stored_totals, "column_name", "left")
    scaled_distances = union_all(
        _categorical_distances(
            _select_counts_by_kind(feed, "text"),
            _select_counts_by_kind(stored, "text"),
            row_counts,
        ),
        _numeric_distances(
            _select_counts_by_kind(feed, "number"),
            _select_counts_by_kind(stored, "number"),
            row_counts,
        ),
    )
    distance = F.col("gap").cast("double") / _scaled_share_difference(
        F.col("feed_rows"), F.lit(0)
    ).cast("double")
    return scaled_distances.select(
        *_REPORT_KEY, "feed_rows", "unseen_rows", distance.alias("distance")
    )


def _value_counts(lines: DataFrame, count_column: str, *group_keys: str) -> DataFrame:
    """Count the occurrences of each ``text`` or ``number`` value in each column."""

    def to_struct(name: str, text: str = "NULL", number: str = "NULL") -> Column:
        return F.expr(
            f"struct('{name}' AS column_name, string({text}) AS text, "
            f"cast({number} AS decimal(12,2)) AS number)"
        )

    text_structs = (to_struct(name, text=name) for name in TEXT_COLUMNS)
    number_structs = (to_struct(name, number=name) for name in NUMBER_COLUMNS)
    return (
        lines.select(*group_keys, F.inline(F.array(*text_structs, *number_structs)))
        .filter("text IS NOT NULL OR number IS NOT NULL")
        .groupBy(*group_keys, "column_name", "text", "number")
        .agg(F.count("*").alias(count_column))
    )


def _select_counts_by_kind(counts: DataFrame, kind: str) -> DataFrame:
    """Select the ``text`` or ``number`` counts, exposing that column as ``value``."""
    return (
        counts.filter(F.isnotnull(kind))
        .withColumn("value", F.col(kind))
        .drop("text", "number")
    )


def _categorical_distances(
    feed: DataFrame, stored: DataFrame, row_counts: DataFrame
) -> DataFrame:
    """Compute the scaled total variation distance for each month and categorical column.

    Shares sum to one, so half the sum of absolute differences equals the sum of the positive ones.
    """
    share_diff = _scaled_share_difference(
        F.col("feed_lines"), F.zeroifnull("stored_lines")
    )
    return (
        feed.join(stored, ["column_name", "value"], "left")
        .join(row_counts, _REPORT_KEY)
        .groupBy(*_REPORT_KEY, *_ROW_COUNT_COLUMNS)
        .agg(
            F.sum(F.greatest(share_diff, F.lit(0))).alias("gap"),
            F.expr("sum(IF(stored_lines IS NULL, feed_lines, 0)) AS unseen_rows"),
        )
    )


def _numeric_distances(
    feed: DataFrame, stored: DataFrame, row_counts: DataFrame
) -> DataFrame:
    """Compute the scaled Kolmogorov-Smirnov distance for each month and numeric column.

    The feed CDF is furthest above the stored CDF at a feed value, and furthest below it just
    before one, so only those points are evaluated.
    """
    bins = (
        union_all(stored, feed.select("column_name", "value"))
        .groupBy("column_name", "value")
        .agg(F.zeroifnull(F.sum("stored_lines")).alias("stored_lines"))
    )
    stored_cumulative, feed_cumulative = run_concurrently(
        feed.sparkSession,
        lambda: with_running_totals(
            bins, ["value"], {"stored": "stored_lines"}, ["column_name"]
        ),
        lambda: with_running_totals(
            feed, ["value"], {"fed": "feed_lines"}, _REPORT_KEY
        ),
    )
    d_plus = _scaled_share_difference(F.col("fed"), F.col("stored"))
    d_minus = -_scaled_share_difference(
        F.expr("fed - feed_lines"), F.expr("stored - stored_lines")
    )
    return (
        feed_cumulative.join(stored_cumulative, ["column_name", "value"])
        .join(row_counts, _REPORT_KEY)
        .groupBy(*_REPORT_KEY, *_ROW_COUNT_COLUMNS)
        .agg(F.max(F.greatest(d_plus, d_minus)).alias("gap"))
    )


def _scaled_share_difference(feed_count: Column, stored_count: Column) -> Column:
    """Return feed share minus stored share, scaled by both row counts to give an exact integer."""
    feed = feed_count.cast("decimal(16,0)")
    stored = stored_count.cast("decimal(16,0)")
    return feed * F.col("stored_rows") - stored * F.col("feed_rows")


def run_feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift between each month's clean records and the stored sales."""
    return feed_drift(read_extract(spark, data_dir), read_sales(spark, data_dir))
