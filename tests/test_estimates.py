"""Tests that approximate aggregates stay within tolerance of the exact results."""

from bisect import bisect_left, bisect_right
from math import ceil

import pytest

from orderloom.plans import estimates
from tests.support import query_rows, collect_tuples

pytestmark = pytest.mark.parametrize("data", ["sf0.1", "odd", "empty"])


def assert_close_counts(approx_rows, exact_rows, exact_columns):
    """Assert that leading columns match and the rest are within max(2, 5%); zeros must be exact."""
    assert [row[:exact_columns] for row in approx_rows] == [
        row[:exact_columns] for row in exact_rows
    ]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        for estimate, count in zip(
            approx_row[exact_columns:], exact_row[exact_columns:], strict=True
        ):
            assert abs(estimate - count) <= (max(2, count * 0.05) if count else 0)


def test_product_line_counts(spark, data_dirs, data):
    exact_rows = query_rows(data_dirs[data], "exact_product_line_counts")
    approx_df = estimates.run_approx_product_line_counts(spark, data_dirs[data])
    assert_close_counts(collect_tuples(approx_df), exact_rows, exact_columns=3)


def test_customer_reach(spark, data_dirs, data):
    exact_rows = query_rows(data_dirs[data], "exact_customer_reach")
    approx_df = estimates.run_approx_customer_reach(spark, data_dirs[data])
    assert_close_counts(collect_tuples(approx_df), exact_rows, exact_columns=4)


def test_line_value_quantiles(spark, data_dirs, data):
    amounts = dict(query_rows(data_dirs[data], "sorted_line_values"))
    approx_rows = collect_tuples(
        estimates.run_approx_line_value_quantiles(spark, data_dirs[data])
    )
    assert [row[:2] for row in approx_rows] == [
        (d, p) for d in amounts for p in estimates.PERCENTILES
    ]
    for deal_size, percentile, line_count, amount in approx_rows:
        values = amounts[deal_size]
        lower_rank = bisect_left(values, amount)
        upper_rank = bisect_right(values, amount)
        target_rank = line_count * percentile / 100
        tolerance = 1 + line_count / 500
        assert line_count == len(values)
        assert lower_rank < upper_rank
        assert (
            lower_rank <= target_rank + tolerance
            and upper_rank >= target_rank - tolerance
        )


def test_best_sellers(spark, data_dirs, data):
    exact_counts = dict(query_rows(data_dirs[data], "lines_per_product"))
    total_lines = sum(exact_counts.values())
    approx_rows = collect_tuples(
        estimates.run_approx_best_sellers(spark, data_dirs[data])
    )
    assert {row[0] for row in approx_rows} >= {
        code for code, n in exact_counts.items() if n >= total_lines / 200
    }
    for code, estimate, reported_total in approx_rows:
        assert reported_total == total_lines
        assert exact_counts[code] >= total_lines / 250
        assert abs(estimate - exact_counts[code]) <= ceil(total_lines / 1000)
