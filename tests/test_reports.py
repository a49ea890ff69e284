"""Test how reports handle ties, nulls and date gaps, and check their physical plans."""

import re
from datetime import date, timedelta
from decimal import Decimal

import pytest

from orderloom.plans import feeds, reports
from orderloom.plans.anomalies import daily_revenue_anomalies
from orderloom.plans.customers import reorder_curve
from orderloom.plans.products import price_volume_mix
from orderloom.plans.publishing import REPORTS
from orderloom.plans.quality import find_duplicate_orders
from orderloom.sources.datasets import read_sales
from tests.support import make_table_df, sale, collect_tuples


def sales(spark, *row_overrides):
    return make_table_df(
        spark,
        "raw_sales",
        (sale(n, **overrides) for n, overrides in enumerate(row_overrides)),
    )


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_top_products_sorts_null_revenue_first_and_breaks_ties_by_code_then_line(spark):
    sales_df = sales(
        spark,
        {"product_code": "a"},
        {"product_code": "B", "product_line": None},
        {"product_code": "B"},
        {"product_code": "z", "total_amount": None},
    )
    top_rows = reports.top_products(sales_df, k=3).collect()
    assert [row[:2] for row in top_rows] == [
        ("z", "Lighting"),
        ("B", "Lighting"),
        ("B", None),
    ]


def test_tied_product_lines_share_a_rank(spark):
    amounts = {"b": 5, "a": 5, "c": 1, "d": 9}
    sales_df = sales(
        spark, *({"product_line": k, "total_amount": v} for k, v in amounts.items())
    )
    ranked_rows = reports.product_line_performance(sales_df).collect()
    assert [row[:2] for row in ranked_rows] == [(1, "d"), (2, "a"), (2, "b"), (4, "c")]


def test_growth_skips_missing_months_and_is_null_after_zero_revenue(spark):
    amounts = {"2023-01-31": 8, "2023-05-01": "7.99", "2023-06-01": 0, "2024-01-01": 3}
    sales_df = sales(
        spark, *({"order_date": k, "total_amount": v} for k, v in amounts.items())
    )
    growth = [
        row.growth_percentage
        for row in reports.month_over_month_growth(sales_df).collect()
    ]
    assert growth == [None, Decimal("-0.13"), -100, None]


def test_revenue_share_is_null_when_total_is_zero(spark):
    assert (
        reports.sales_by_country(sales(spark, {"total_amount": 0})).first()[-1] is None
    )


def test_sales_slice_filters_are_optional(spark):
    sales_df = sales(spark, {}, {"country": None}, {"order_date": "2023-03-16"})
    assert reports.sales_slice(sales_df).count() == 3
    assert collect_tuples(
        reports.sales_slice(sales_df, end=date(2023, 3, 15)), "id"
    ) == [(0,), (1,)]
    assert collect_tuples(
        reports.sales_slice(sales_df, countries=["Veldoria"]), "id"
    ) == [(0,), (2,)]
    assert reports.sales_slice(sales_df, statuses=[]).count() == 0


def test_duplicate_orders_require_same_lines_with_same_counts(spark):
    orders = {1: "aab", 2: "baa", 3: "abb", 4: "ab"}
    sales_df = sales(
        spark,
        *(
            {
                "order_number": order,
                "order_line_number": order + n,
                "product_code": code,
            }
            for order, codes in orders.items()
            for n, code in enumerate(codes)
        ),
    )
    assert collect_tuples(find_duplicate_orders(sales_df)) == [(2, 1, 3, 30)]


def test_day_without_sales_can_be_an_anomaly(spark):
    weeks = [date(2024, 1, 1) + timedelta(weeks=n) for n in range(9)]
    sales_df = sales(
        spark, *({"order_date": weeks[n], "total_amount": 100 + n} for n in range(8))
    )
    anomalies_df = daily_revenue_anomalies(sales_df, as_of=weeks[8])
    assert collect_tuples(anomalies_df, "sales_date", "revenue", "baseline_mean") == [
        (weeks[8], 0, 103.5)
    ]


def test_price_volume_mix_decomposes_revenue_change(spark):
    def make_order_line(year, code, units, price):
        line = {"order_date": date(year, 1, 1), "product_code": code, "quantity": units}
        return line | {"total_amount": units * price}

    prior_year = [
        make_order_line(2022, "cheap", 10, 1),
        make_order_line(2022, "dear", 10, 3),
        make_order_line(2022, "old", 1, 7),
    ]
    current_year = [
        make_order_line(2023, "cheap", 10, 2),
        make_order_line(2023, "dear", 30, 3),
        make_order_line(2023, "new", 1, 5),
    ]
    outside_ytd = [{"order_date": "2022-07-01"}, {"order_date": "2023-07-01"}]
    result_df = price_volume_mix(
        sales(spark, *prior_year, *current_year, *outside_ytd), as_of=date(2023, 6, 30)
    )
    assert collect_tuples(result_df) == [
        ("Lighting", 2022, 0, 0, 0, 0, 57, 57),
        ("Lighting", 2023, 47, 40, 20, 10, -2, 115),
    ]


def test_reorder_curve_accounts_for_right_censored_intervals(spark):
    orders = [("A", 1), ("A", 4), ("B", 9), ("C", 2)]
    sales_df = sales(
        spark,
        *({"customer_name": c, "order_date": date(2024, 1, d)} for c, d in orders),
    )
    assert collect_tuples(reorder_curve(sales_df, as_of=date(2024, 1, 10))) == [
        (3, 3, 1, 0.333333333)
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_prune_columns_and_avoid_python_udfs_and_slow_operators(
    spark, data_dirs, plan_of, name
):
    plan = plan_of(REPORTS[name].build(read_sales(spark, data_dirs["sf0.001"])))
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert read_schemas and all(schema.count(":") <= 6 for schema in read_schemas)
    assert not re.search("Python|Cartesian|NestedLoop|SortAggregate", plan)


def test_top_customers_avoids_global_sort(spark, data_dirs, plan_of):
    plan = plan_of(reports.run_top_customers(spark, data_dirs["sf0.001"]))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_sales_slice_pushes_down_all_four_filters(spark, data_dirs, plan_of):
    plan = plan_of(reports.run_sales_slice(spark, data_dirs["sf0.001"]))
    (pushed_filters,) = re.findall("PushedFilters: (.*)", plan)
    for condition in (
        "OrEqual(order_date",
        "In(product_line",
        "In(country",
        "EqualTo(status",
    ):
        assert condition in pushed_filters


def test_clean_sales_uses_one_scan_and_one_shuffle(spark, data_dirs, plan_of):
    plan = plan_of(feeds.run_clean_sales(spark, data_dirs["sf0.001"]))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == plan.count("ReadSchema") == 1
    assert "remarks" not in plan
    assert not any(
        "RLIKE" in line for line in plan.splitlines() if line.startswith("Condition")
    )
