"""Tests for cleaning raw records. The invalid records are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderloom.functions.text import MISSING_TOKENS, is_missing
from orderloom.operators.cleaning import clean_records, validate_records
from orderloom.plans.feeds import QUARANTINE_TABLE, cleaning_summary, quarantine
from orderloom.schema import BUSINESS_COLUMNS, FIELD_COLUMNS, MissingColumnsError
from orderloom.sources.datasets import read_extract
from orderloom.sources.store import Store
from tests.support import (
    evaluate_column_function,
    make_table_df,
    record,
    sale,
    collect_tuples,
)

VALIDATION_CASES = [
    ({}, None, None),
    ({"quantityordered": "1", "priceeach": "0", "sales": "-0.00"}, None, None),
    ({"status": "\U0001f4e6" * 50, "productcode": " "}, None, None),
    ({"orderdate": "N/A", "ordernumber": None}, "invalid_date", "orderdate"),
    ({"ordernumber": "x", "sales": "NaN"}, "missing_critical", "sales"),
    ({"productcode": "", "priceeach": None}, "missing_critical", "productcode"),
    ({"quantityordered": "0", "sales": "1,000"}, "bad_number", "sales"),
    (
        {"orderlinenumber": "2147483648", "quantityordered": "3.7"},
        "bad_number",
        "orderlinenumber",
    ),
    ({"quantityordered": "0", "status": "s" * 51}, "out_of_range", "quantityordered"),
    ({"priceeach": "-0.001", "sales": "-1"}, "out_of_range", "priceeach"),
    ({"country": "c" * 101, "customername": "n" * 256}, "too_long", "customername"),
]


def records(spark, *rows):
    return make_table_df(spark, "extract_rows", rows)


def test_is_missing_matches_only_null_and_exact_tokens(spark):
    assert all(evaluate_column_function(spark, is_missing, [None, *MISSING_TOKENS]))
    assert (
        evaluate_column_function(spark, is_missing, [" ", " NA", "none", "Unknown"])
        == [False] * 4
    )


def test_validation_reports_first_failing_rule_and_field(spark):
    rows = (
        record(n, **overrides) for n, (overrides, *_) in enumerate(VALIDATION_CASES)
    )
    validated_df = validate_records(records(spark, *rows))
    assert collect_tuples(validated_df, "row_id", "reject_reason", "failed_column") == [
        (n, rule, field) for n, (_, rule, field) in enumerate(VALIDATION_CASES)
    ]


def test_cleaning_fills_missing_optional_fields_with_defaults(spark):
    raw_record = record(
        1, status="N/A", productline=None, customername="", dealsize=" "
    )
    expected = sale(1, status="Unknown", product_line="Uncategorized", deal_size=" ")
    expected["customer_name"] = "Unknown Customer"
    assert collect_tuples(
        clean_records(records(spark, raw_record)), *BUSINESS_COLUMNS
    ) == [tuple(expected[name] for name in BUSINESS_COLUMNS)]


def test_deduplication_keeps_first_valid_record(spark):
    raw_df = records(
        spark,
        record(3, ordernumber="007"),
        record(1, ordernumber="7", sales="-1"),
        record(2, ordernumber="7.0"),
    )
    assert collect_tuples(clean_records(raw_df), "order_number", "row_id") == [(7, 2)]


def test_missing_columns_error_lists_column_names(spark):
    with pytest.raises(MissingColumnsError, match="country, sales"):
        clean_records(records(spark, record(1)).drop("sales", "country"))


def test_extra_columns_may_have_any_name(spark):
    raw_df = records(spark, record(1)).withColumnRenamed("remarks", "note no. 1")
    assert clean_records(raw_df).count() == 1


def test_cleaning_is_idempotent(spark, data_dirs):
    cleaned_df = clean_records(read_extract(spark, data_dirs["sf0.001"]))
    string_columns = (
        F.col(column).cast("string").alias(field)
        for field, column in FIELD_COLUMNS.items()
    )
    assert collect_tuples(
        clean_records(cleaned_df.select("row_id", *string_columns).repartition(5))
    ) == collect_tuples(cleaned_df)


def test_every_record_is_accepted_or_quarantined_unchanged(spark, data_dirs, tmp_path):
    raw_df = read_extract(spark, data_dirs["sf0.001"])
    quarantine(raw_df, Store(spark, tmp_path))
    rejected_df = Store(spark, tmp_path).read(QUARANTINE_TABLE).select(raw_df.columns)
    accepted_df = raw_df.join(clean_records(raw_df), "row_id", "left_semi")
    assert collect_tuples(rejected_df.union(accepted_df)) == collect_tuples(raw_df)


def test_cleaning_summary_rounds_half_up(spark):
    raw_df = records(spark, *map(record, range(15)), record(15, ordernumber="3"))
    assert collect_tuples(cleaning_summary(raw_df)) == [
        (16, 0, 0, 0, 0, 0, 1, 15, 1, Decimal("6.3"))
    ]
