"""Clean raw text records into typed, valid order lines, with a reason for every rejected record.

A record has the twelve text ``FIELDS`` and a unique ``row_id`` that gives the input order.
``validate_records`` works row by row, so it supports both batch and streaming input. The column
expressions are large and never change, so each is built once.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import DateParser, parse_date
from orderloom.functions.numbers import is_negative, parse_amount, parse_integer
from orderloom.functions.text import exceeds_length, is_missing, replace_missing
from orderloom.operators.dedup import keep_first, find_duplicates
from orderloom.schema import (
    BUSINESS_COLUMNS,
    DEFAULTS,
    FIELD_COLUMNS,
    FIELDS,
    BUSINESS_KEY,
    MAX_TEXT_LENGTHS,
    require_columns,
)
from orderloom.session import built_once

# Row-level validation rules, in order of precedence.
RECORD_RULES = [
    "invalid_date",
    "missing_critical",
    "bad_number",
    "out_of_range",
    "too_long",
]
DUPLICATE = "duplicate"

NUMBER_FIELDS = [
    "ordernumber",
    "orderlinenumber",
    "quantityordered",
    "priceeach",
    "sales",
]
CRITICAL_FIELDS = [
    field for field in FIELDS if field in (*NUMBER_FIELDS, "productcode")
]
OPTIONAL_FIELDS = [
    field for field, column in FIELD_COLUMNS.items() if column in DEFAULTS
]


@built_once
def date_columns() -> dict[str, Column]:
    """Return the expression for the order date, which is null if parsing fails."""
    return {"order_date": _isolate_codegen(parse_date(F.col("orderdate")))}


@built_once
def number_columns() -> dict[str, Column]:
    """Return expressions for the five numeric columns, each null if parsing fails."""
    parsed_columns = {
        "order_number": parse_integer(F.col("ordernumber"), "bigint"),
        "order_line_number": parse_integer(F.col("orderlinenumber"), "int"),
        "quantity": parse_integer(F.col("quantityordered"), "int"),
        "unit_price": parse_amount(F.col("priceeach")),
        "total_amount": parse_amount(F.col("sales")),
    }
    return {name: _isolate_codegen(column) for name, column in parsed_columns.items()}


@built_once
def optional_text_columns() -> dict[str, Column]:
    """Return expressions for the five optional text columns, with defaults for missing values."""
    return {
        FIELD_COLUMNS[field]: replace_missing(
            F.col(field), DEFAULTS[FIELD_COLUMNS[field]]
        )
        for field in OPTIONAL_FIELDS
    }


def with_inferred_dates(records: DataFrame, parser: DateParser) -> DataFrame:
    """Convert ``orderdate`` to ISO format where standard parsing fails but ``parser`` succeeds.

    For those rows, ``guessed`` holds the raw value and the name of the matched format
    (``reading``). It is null for all other rows.
    """
    raw_date = F.col("orderdate")
    inferred = F.col("guessed")
    fallback = F.when(parse_date(raw_date).isNull(), parser(raw_date))
    return records.withColumn("guessed", F.explode(F.array(fallback))).withColumns(
        {
            "orderdate": F.coalesce(inferred["date"].cast("string"), raw_date),
            "guessed": F.when(
                inferred.isNotNull(),
                F.struct(raw_date, inferred["reading"].alias("reading")),
            ),
        }
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Add the parsed date and numeric columns, plus ``reject_reason`` and ``failed_column``.

    The last two identify the first violated rule in ``RECORD_RULES`` and the first field that
    violates it. Both are null for a valid record.
    """
    require_columns(records, FIELDS)
    parsed_columns = date_columns() | number_columns()
    # Spark pushes filters through projections, repeating the parsing inside each filter. It
    # doesn't push them through a generator, so every field is parsed exactly once.
    pushdown_barrier = F.inline(
        F.array(F.struct(*parsed_columns, _first_violation().alias("fault")))
    )
    return (
        records.withColumns(parsed_columns)
        .select(records["*"], pushdown_barrier)
        .select("*", "fault.*")
        .drop("fault")
    )


def filter_valid_through_rule(validated: DataFrame, rule: str) -> DataFrame:
    """Return the validated records that pass ``rule`` and all rules before it."""
    applied_rules = RECORD_RULES[: RECORD_RULES.index(rule) + 1]
    reason = F.col("reject_reason")
    return validated.filter(reason.isNull() | ~reason.isin(applied_rules))


def to_order_lines(
    validated: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Project validated records to the twelve business columns, followed by ``extra_columns``."""
    text_columns = {**optional_text_columns(), "product_code": F.col("productcode")}
    return validated.withColumns(text_columns).select(*BUSINESS_COLUMNS, *extra_columns)


def get_valid_lines(
    records: DataFrame, extra_columns: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return the records that pass validation as order lines, including duplicates."""
    return to_order_lines(
        validate_records(records).filter(F.isnull("reject_reason")), extra_columns
    )


def clean_records(records: DataFrame) -> DataFrame:
    """Return the first valid record per business key, as an order line with its ``row_id``."""
    return keep_first(get_valid_lines(records), BUSINESS_KEY, ["row_id"])


def duplicate_lines(valid_lines: DataFrame) -> DataFrame:
    """Return the duplicates that ``clean_records`` drops, each with its key's ``kept_row_id``."""
    duplicates = find_duplicates(
        valid_lines, BUSINESS_KEY, "row_id", first="kept_row_id"
    )
    return duplicates.withColumn("reject_reason", F.lit(DUPLICATE))


def failed_value() -> Column:
    """Return the raw value of the field named by ``failed_column``, aliased as ``raw_value``."""
    cases = " ".join(f"WHEN '{field}' THEN {field}" for field in FIELDS)
    return F.expr(f"CASE failed_column {cases} END").alias("raw_value")


def rule_violation_counts() -> list[Column]:
    """Return a ``<rule>_rows`` count over validated records for each of ``RECORD_RULES``."""
    reason = F.col("reject_reason")
    return [F.count_if(reason == rule).alias(f"{rule}_rows") for rule in RECORD_RULES]


def _iter_rule_checks() -> Iterator[tuple[str, str, Column]]:
    """Yield (rule, field, violation condition) tuples in order of precedence."""
    parse_failed = {field: F.isnull(FIELD_COLUMNS[field]) for field in NUMBER_FIELDS}
    yield "invalid_date", "orderdate", F.isnull("order_date")
    for field in CRITICAL_FIELDS:
        # A successfully parsed number can't be missing, so skip the missing-value token lookup.
        yield "missing_critical", field, parse_failed.get(
            field, F.lit(True)
        ) & is_missing(F.col(field))
    for field in NUMBER_FIELDS:
        yield "bad_number", field, parse_failed[field]
    yield "out_of_range", "quantityordered", F.col("quantity") <= 0
    for field in ("priceeach", "sales"):
        yield "out_of_range", field, is_negative(F.col(field))
    for field, column in FIELD_COLUMNS.items():
        if column in MAX_TEXT_LENGTHS:
            yield "too_long", field, exceeds_length(
                F.col(field), MAX_TEXT_LENGTHS[column]
            )


@built_once
def _first_violation() -> Column:
    case_expr = F.when(F.lit(False), None)
    for rule, field, is_violated in _iter_rule_checks():
        violation = F.expr(
            f"struct('{rule}' AS reject_reason, '{field}' AS failed_column)"
        )
        case_expr = case_expr.when(is_violated, violation)
    return case_expr


def _isolate_codegen(value: Column) -> Column:
    """Return the same value, referenced twice so that codegen extracts it into its own method.

    Otherwise all conversions of a record share one method, so large that the JVM optimises it
    poorly, and cleaning takes about 50% longer.
    """
    return F.greatest(value, value)
