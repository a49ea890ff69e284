"""Data quality reports for raw feeds: cleaning results and the records that a load would drop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import guess_date, parse_day_first
from orderloom.functions.money import MONEY_TYPE, percentage
from orderloom.functions.text import changed_columns, is_missing
from orderloom.operators import cleaning
from orderloom.operators.cleaning import (
    RECORD_RULES,
    validate_records,
    rule_violation_counts,
    get_valid_lines,
)
from orderloom.operators.dedup import keep_first
from orderloom.operators.joins import union_all
from orderloom.plans.staged_loads import lookup_stored_ids
from orderloom.schema import DETAIL_COLUMNS, BUSINESS_KEY
from orderloom.session import materialize
from orderloom.sources.datasets import read_extract, read_sales
from orderloom.sources.store import Store

QUARANTINE_TABLE = "quarantine"


def cleaning_summary(records: DataFrame) -> DataFrame:
    """Return one row counting every record as kept, duplicate or rejected by first failed rule."""
    is_valid = F.isnull("reject_reason")
    valid_key = (F.when(is_valid, F.col(name)).alias(name) for name in BUSINESS_KEY)
    group_counts = (
        validate_records(records).groupBy("reject_reason", *valid_key).count()
    )

    def sum_where(condition: str, alias: str, value_expr: str = "count") -> str:
        return f"coalesce(sum({value_expr}) FILTER (WHERE {condition}), 0) AS {alias}"

    return (
        group_counts.selectExpr(
            sum_where("true", "initial_rows"),
            *(
                sum_where(f"reject_reason = '{rule}'", f"{rule}_rows")
                for rule in RECORD_RULES
            ),
            sum_where(
                "reject_reason IS NULL", "duplicate_rows", value_expr="count - 1"
            ),
            sum_where("reject_reason IS NULL", "final_rows", value_expr="1"),
        )
        .withColumn("rows_removed", F.expr("initial_rows - final_rows"))
        .withColumn(
            "removed_percentage",
            percentage("rows_removed", "initial_rows", 1).cast("decimal(4,1)"),
        )
    )


def quarantine(records: DataFrame, output: Store) -> DataFrame:
    """Quarantine every rejected record in full, with its reject reason, for the sender to review.

    Invalid records include ``failed_column`` and ``raw_value``; duplicates include ``kept_row_id``.
    Rejections are determined on a narrow projection, then joined back to the full records.
    """
    result_columns = ["row_id", "reject_reason", "failed_column"]
    validated = materialize(
        validate_records(records).select(*result_columns, *BUSINESS_KEY)
    )
    is_valid = F.isnull("reject_reason")
    rejections = union_all(
        validated.filter(~is_valid),
        cleaning.duplicate_lines(validated.filter(is_valid)),
    )
    rejected_records = records.join(
        materialize(rejections.select(*result_columns, "kept_row_id")), "row_id"
    )
    return output.publish(
        QUARANTINE_TABLE, rejected_records.select("*", cleaning.failed_value())
    )


def recover_dates(records: DataFrame) -> DataFrame:
    """Infer the dates that cleaning cannot parse, reporting the interpretation as ``reading``.

    Both are null if the string contains no date. Results are for review; cleaning ignores them.
    """
    raw_date = F.col("orderdate")
    is_unparseable = ~is_missing(raw_date) & F.isnull(
        cleaning.date_columns()["order_date"]
    )
    return (
        records.filter(is_unparseable)
        .select("row_id", "orderdate", guess_date(raw_date).alias("guess"))
        .selectExpr("row_id", "orderdate", "guess.date AS order_date", "guess.reading")
    )


def misread_order_dates(records: DataFrame) -> DataFrame:
    """Find records with likely day-first dates that cleaning parses as month-first.

    ``01/07/2024`` is valid in both formats, so no rule rejects it and its revenue is attributed to
    the wrong month. A record is flagged if its order's unambiguous dates include the day-first
    ``likely_date`` but not the ``order_date`` that cleaning produces.
    """
    parsed = materialize(
        records.select(
            "row_id",
            "file_name",
            cleaning.number_columns()["order_number"].alias("order_number"),
            "orderdate",
            cleaning.date_columns()["order_date"].alias("order_date"),
            parse_day_first(F.col("orderdate")).alias("likely_date"),
        )
    )
    is_ambiguous = F.expr("(likely_date <> order_date) IS TRUE")
    order_dates = parsed.filter(~is_ambiguous).select("order_number", "order_date")
    unambiguous_dates = materialize(order_dates.distinct())
    likely_date_keys = unambiguous_dates.withColumnRenamed("order_date", "likely_date")
    return (
        parsed.filter(is_ambiguous)
        .join(likely_date_keys, likely_date_keys.columns, "left_semi")
        .join(unambiguous_dates, unambiguous_dates.columns, "left_anti")
        .select(parsed.columns)
    )


def delivery_reject_alerts(
    records: DataFrame, min_rows: int = 20, factor: int = 2
) -> DataFrame:
    """Compare each file's reject rate with the combined rate of all other files.

    A file with at least ``min_rows`` is flagged if its rate exceeds ``factor`` times that baseline.
    """
    rule_columns = [f"{rule}_rows" for rule in RECORD_RULES]
    file_stats = materialize(
        validate_records(records)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("total_rows"),
            F.count("reject_reason").alias("invalid_rows"),
            *rule_violation_counts(),
        )
    )
    total = F.col("total_rows")
    invalid = F.col("invalid_rows")
    other_total = file_stats.agg(F.sum(total)).scalar() - total
    other_invalid = file_stats.agg(F.sum(invalid)).scalar() - invalid
    top_rule_pos = F.array_position(
        F.array(*rule_columns), F.greatest(*rule_columns)
    ).cast("int")
    wide_type = "decimal(18,0)"
    exceeds_threshold = (
        invalid.cast(wide_type) * other_total
        > other_invalid.cast(wide_type) * total * factor
    )
    return file_stats.select(
        "file_name",
        total,
        invalid,
        percentage(invalid, total).alias("invalid_percentage"),
        percentage(other_invalid, other_total).alias("others_percentage"),
        F.when(invalid > 0, F.element_at(F.lit(RECORD_RULES), top_rule_pos)).alias(
            "top_reason"
        ),
        ((total >= min_rows) & exceeds_threshold).alias("alert"),
    )


def skipped_corrections(records: DataFrame, sales: DataFrame) -> DataFrame:
    """Find valid records that differ from their stored line, which an insert-only load drops.

    Business keys are matched first, so only the stored lines that were resent are read in full.
    """
    valid_lines = materialize(get_valid_lines(records))
    resent_ids = materialize(
        lookup_stored_ids(sales, valid_lines).selectExpr("stored_id AS id")
    )
    matched_sales = sales.join(resent_ids, "id", "left_semi")
    stored_lines = materialize(
        matched_sales.select(
            *BUSINESS_KEY, "id", F.struct(*DETAIL_COLUMNS).alias("stored")
        )
    )
    return (
        valid_lines.join(stored_lines, BUSINESS_KEY)
        .select(
            "row_id",
            *BUSINESS_KEY,
            F.col("id").alias("stored_id"),
            changed_columns(F.col("stored"), F.struct(*DETAIL_COLUMNS)).alias(
                "changed_columns"
            ),
            F.expr("total_amount - stored.total_amount")
            .cast(MONEY_TYPE)
            .alias("amount_difference"),
        )
        .filter("changed_columns <> ''")
    )


def order_line_lineage(records: DataFrame, sales: DataFrame) -> DataFrame:
    """Classify each delivered key as ``already_stored``, ``inserted`` (with source) or ``lost``."""
    valid_row_id = F.when(F.isnull("reject_reason"), F.col("row_id"))
    keyed_records = materialize(
        validate_records(records)
        .dropna(subset=BUSINESS_KEY)
        .select(*BUSINESS_KEY, "file_name", valid_row_id.alias("valid_row"))
    )
    file_stats = keyed_records.groupBy(*BUSINESS_KEY, "file_name").agg(
        F.count("*").alias("rows"),
        F.count_if(F.isnull("valid_row")).alias("invalid"),
        F.min("valid_row").alias("first_valid_row"),
    )
    key_stats = file_stats.groupBy(*BUSINESS_KEY).agg(
        F.sum("rows").alias("rows_delivered"),
        F.count("*").alias("files"),
        F.sum("invalid").alias("rows_invalid"),
        F.min("first_valid_row").alias("kept_row"),
        F.min_by("file_name", "first_valid_row").alias("kept_file"),
    )
    return key_stats.join(
        lookup_stored_ids(sales, keyed_records), BUSINESS_KEY, "left"
    ).selectExpr(
        *BUSINESS_KEY,
        "rows_delivered",
        "files",
        "rows_invalid",
        """CASE WHEN stored_id IS NOT NULL THEN 'already_stored'
                WHEN kept_row IS NOT NULL THEN 'inserted'
                ELSE 'lost' END AS outcome""",
        "IF(stored_id IS NULL, kept_row, NULL) AS source_row_id",
        "IF(stored_id IS NULL, kept_file, NULL) AS source_file",
        "stored_id",
    )


def run_parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's order date, returning null for unsupported formats."""
    records = read_extract(spark, data_dir)
    return records.withColumns(cleaning.date_columns()).select("row_id", "order_date")


def run_parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order dates in unsupported formats on a best-effort basis."""
    return recover_dates(read_extract(spark, data_dir))


def run_misread_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day-first dates that cleaning silently parses as month-first."""
    return misread_order_dates(read_extract(spark, data_dir))


def run_coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the five numeric fields, returning null for values that are malformed or don't fit."""
    numeric_columns = cleaning.number_columns()
    return (
        read_extract(spark, data_dir)
        .withColumns(numeric_columns)
        .select("row_id", *numeric_columns)
    )


def run_fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill defaults in the five optional text fields and count the defaults used per record."""
    filled_columns = (
        expr.alias(name) for name, expr in cleaning.optional_text_columns().items()
    )
    missing_count = sum(
        is_missing(F.col(field)).cast("int") for field in cleaning.OPTIONAL_FIELDS
    )
    return read_extract(spark, data_dir).select(
        "row_id", *filled_columns, missing_count.alias("defaults_used")
    )


def run_drop_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that pass date validation, with their parsed dates."""
    parsed = read_extract(spark, data_dir).withColumns(cleaning.date_columns())
    return parsed.dropna(subset="order_date").select(
        "row_id", "orderdate", "order_date"
    )


def run_drop_null_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a valid date and all six critical fields, which remain raw strings."""
    validated = validate_records(read_extract(spark, data_dir))
    complete_records = cleaning.filter_valid_through_rule(validated, "missing_critical")
    return complete_records.select("row_id", *cleaning.CRITICAL_FIELDS)


def run_filter_valid_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that remain after numeric parsing and range validation."""
    validated = validate_records(read_extract(spark, data_dir))
    return cleaning.filter_valid_through_rule(validated, "out_of_range").select(
        "row_id", *cleaning.number_columns()
    )


def run_dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by business key, returning the row ID and file of the first valid record."""
    valid_lines = get_valid_lines(
        read_extract(spark, data_dir), ["row_id", "file_name"]
    )
    return keep_first(
        valid_lines.select(*BUSINESS_KEY, "row_id", "file_name"),
        BUSINESS_KEY,
        ["row_id"],
    )


def run_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw records into typed, valid order lines, deduplicated by business key."""
    return cleaning.clean_records(read_extract(spark, data_dir))


def run_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that cleaning keeps and that each rule removes."""
    return cleaning_summary(read_extract(spark, data_dir))


def run_quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected records and list the failed rule and offending value for each."""
    return quarantine(read_extract(spark, data_dir), Store.scratch(spark)).select(
        "row_id",
        "file_name",
        "reject_reason",
        "failed_column",
        "raw_value",
        "kept_row_id",
    )


def run_delivery_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag delivered files with a much higher reject rate than the other files."""
    return delivery_reject_alerts(read_extract(spark, data_dir))


def run_skipped_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the resent lines that differ from the stored ones."""
    return skipped_corrections(
        read_extract(spark, data_dir), read_sales(spark, data_dir)
    )


def run_order_line_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each delivered order line to its source file and row."""
    return order_line_lineage(
        read_extract(spark, data_dir), read_sales(spark, data_dir)
    )
