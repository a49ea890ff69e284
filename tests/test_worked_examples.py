"""Job tests on small inputs, with expected results computed by hand independently of the SQL."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from orderloom.jobs import discover_jobs
from tests.support import record, sale, staged, collect_tuples, write_data_dir

JOBS = discover_jobs()
JANUARY, FEBRUARY, MARCH, APRIL = (date(2023, month, 1) for month in (1, 2, 3, 4))


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](
        spark, write_data_dir(tmp_path / job, **tables)
    )


def sales(*row_overrides):
    return [
        sale(number, **overrides)
        for number, overrides in enumerate(row_overrides, start=1)
    ]


def test_date_is_flagged_when_order_confirms_only_swapped_day_and_month(run):
    dates = [(1, "01/07/2024"), (1, "2024-07-01"), (2, "01/07/2024"), (2, "2024-01-07")]
    dates += [
        (3, "01/07/2024"),
        (4, "01/07/2024"),
        (4, "2024-07-01"),
        (4, "2024-01-07"),
    ]
    rows = [
        record(n, ordernumber=str(order), orderdate=day)
        for n, (order, day) in enumerate(dates)
    ]
    assert collect_tuples(run("misread_order_dates", extract_rows=rows)) == [
        (0, "a.csv", 1, "01/07/2024", date(2024, 1, 7), date(2024, 7, 1))
    ]


def test_reconciles_row_counts_and_amounts_per_file(run):
    rows = [record(1, sales="1"), record(2, sales="20"), record(3, quantityordered="0")]
    rows += [record(4, ordernumber="2", sales="300", file_name="b.csv")]
    assert collect_tuples(
        run("delivery_reconciliation", extract_rows=rows, raw_sales=[sale(1)])
    ) == [
        ("a.csv", 3, 1, 0, 1, 1, 0, 1, 20),
        ("b.csv", 1, 0, 1, 0, 0, 300, 0, 0),
    ]


def test_correction_impact_change_feed_and_load_report_reflect_staged_rows(run):
    tables = {
        "raw_sales": [sale(1), sale(2)],
        "staged_sales": [
            staged(1, total_amount=99),
            staged(2),
            staged(3, total_amount=5),
            staged(4, order_number=1, order_date=APRIL, total_amount=12),
            staged(5, order_number=2, quantity=0),
        ],
    }
    assert collect_tuples(run("correction_impact", **tables)) == [
        (MARCH, 2, 0, 20, -5, 15),
        (APRIL, 0, 1, 0, 12, 12),
    ]
    assert collect_tuples(run("upsert_change_feed", **tables)) == [
        (1, 1, "updated", "order_date,total_amount", 2),
        (3, 1, "inserted", None, 5),
    ]
    assert collect_tuples(run("load_report", **tables)) == [(5, 1, 3, 1, 3)]


def test_product_crossing_abc_threshold_stays_in_higher_class(run):
    amounts = {"a": 70, "b": 15, "c": 10, "d": 5, "e": None}
    rows = sales(
        *(
            {"product_code": code, "total_amount": amount}
            for code, amount in amounts.items()
        )
    )
    assert collect_tuples(run("product_abc_classes", raw_sales=rows)) == [
        ("a", 70, 70, "A"),
        ("b", 15, 85, "A"),
        ("c", 10, 95, "B"),
        ("d", 5, 100, "C"),
        ("e", 0, 100, "C"),
    ]


def test_return_rate_alert_requires_statistical_significance(run):
    lines = (
        [("a", "Returned")] * 9
        + [("b", "Returned"), ("b", "Open")]
        + [("c", "Delivered")] * 40
    )
    rows = sales(*({"product_code": code, "status": status} for code, status in lines))
    # Overall return rate: 20%. Confidence interval lower bounds: 9 / (9 + 9) for a, 1 / (1 + 9) for b.
    assert collect_tuples(run("product_return_rates", raw_sales=rows)) == [
        ("a", 9, 9, 100, True),
        ("b", 1, 1, 100, False),
        ("c", 40, 0, 0, False),
    ]


def test_product_line_history_uses_daily_majority(run):
    product_lines = {
        JANUARY: "BA",
        FEBRUARY: "A",
        MARCH: "ABB",
        APRIL: ["Uncategorized", None],
    }
    lines = (
        {"order_date": day, "product_line": line}
        for day in product_lines
        for line in product_lines[day]
    )
    assert collect_tuples(run("product_line_history", raw_sales=sales(*lines))) == [
        ("P1", 1, "A", JANUARY, MARCH),
        ("P1", 2, "B", MARCH, None),
    ]


def test_rule_violations_are_counted_and_listed(run):
    tables = {
        "raw_sales": [sale(70, order_number=3)],
        "staged_sales": [
            staged(1, order_date=None, quantity=0),
            staged(2, order_number=1, batch_id=2, deal_size="d" * 21),
            staged(3, unit_price="-0.004", total_amount="99999999.995"),
            staged(4, quantity=None, deal_size="d" * 20),
        ],
    }
    counts_df = run("validate_contract", **tables)
    assert counts_df.count() == 18
    assert collect_tuples(counts_df.filter("n_rows > 0")) == [
        ("length", "deal_size", 1),
        ("not_null", "order_date", 1),
        ("overflow", "total_amount", 1),
        ("range", "quantity", 1),
        ("unique", "order_number,order_line_number", 1),
    ]
    assert collect_tuples(run("check_not_null", **tables)) == [(1, 1, "order_date")]
    assert collect_tuples(run("check_ranges", **tables)) == [(1, 1, "quantity", "0")]
    assert collect_tuples(run("check_lengths", **tables)) == [
        (2, 2, "deal_size", "d" * 21)
    ]
    assert collect_tuples(run("check_unique_key", **tables)) == [
        (1, 1, 2, 2, 1, 2, None),
        (3, 1, 1, 1, 3, 1, 70),
    ]


def test_order_mart_uses_first_known_customer_and_country(run):
    rows = [
        sale(1, customer_name="Unknown Customer", status="Unknown"),
        sale(
            2,
            order_number=1,
            order_line_number=2,
            order_date=JANUARY,
            country="Lusmeria",
        ),
        sale(3, quantity=None, total_amount=None, country=None),
        sale(
            4, order_number=3, order_line_number=2, status="Returned", product_code="P2"
        ),
    ]
    assert collect_tuples(run("build_order_mart", raw_sales=rows)) == [
        (1, JANUARY, "Acme", "Veldoria", "Open", 2, 1, 4, 20),
        (3, date(2023, 3, 15), "Acme", "Veldoria", "Mixed", 2, 2, 2, 10),
    ]


def test_customer_mart_reports_order_intervals_and_top_product_line(run):
    rows = sales(
        {"order_date": JANUARY, "product_line": "Tools", "total_amount": 20},
        {"order_date": FEBRUARY},
        {"order_date": MARCH},
        {"order_date": MARCH, "order_number": 3, "country": None, "total_amount": None},
        {"customer_name": None},
    )
    assert collect_tuples(run("build_customer_mart", raw_sales=rows)) == [
        ("Acme", JANUARY, MARCH, 3, 40, None, "Lighting", 28, 31)
    ]


def test_column_catalog_orders_values_by_native_type(run):
    rows = sales({"quantity": 10}, {"quantity": 9, "status": "é"}, {"quantity": None})
    column_stats = {
        row[0]: row[1:] for row in collect_tuples(run("column_catalog", raw_sales=rows))
    }
    assert len(column_stats) == 14
    assert column_stats["quantity"] == (1, 2, "9", "10", "9", 1, None)
    assert column_stats["status"] == (0, 2, "Open", "é", "Open", 2, 4)
    assert column_stats["unit_price"] == (0, 1, "5.00", "5.00", "5.00", 3, None)


def test_quality_expectations_check_only_applicable_rows(run):
    rows = sales(
        {"total_amount": "10.01"},
        {"total_amount": "10.02", "customer_name": "Acme "},
        {"quantity": None, "customer_name": None},
        {"order_date": "2023-03-17"},
    )
    assert collect_tuples(run("sales_quality_suite", raw_sales=rows)) == [
        ("amount_matches", 3, 1, Decimal("33.33"), False, 2),
        ("amounts_present", 4, 1, 25, False, 3),
        ("customer_known", 4, 1, 25, False, 3),
        ("customer_trimmed", 3, 1, Decimal("33.33"), False, 2),
        ("dated_before_load", 4, 1, 25, False, 4),
        ("product_line_known", 4, 0, 0, True, None),
    ]


def test_line_is_late_if_loaded_on_or_after_eighth_of_next_month(run):
    load_times = [
        datetime(2023, 4, 7, 23),
        datetime(2023, 4, 8),
        None,
        datetime(2023, 3, 1),
    ]
    rows = sales(*({"created_at": load_time} for load_time in load_times))
    assert collect_tuples(run("late_loaded_sales", raw_sales=rows)) == [
        (MARCH, 4, 1, 1, 40, 10, 25, 24)
    ]


def test_cube_distinguishes_null_values_from_totals(run):
    cube_df = run(
        "sales_cube", raw_sales=sales({}, {"order_number": 1, "status": None})
    )
    assert cube_df.count() == 8 + 2 * 8
    assert collect_tuples(
        cube_df.filter("rolled_up >= 14").drop("sales_month", "product_line", "country")
    ) == [
        (14, "Open", 1, 1, 1, 2, 10),
        (14, None, 1, 1, 1, 2, 10),
        (15, None, 2, 1, 1, 4, 20),
    ]


def test_rolling_30_day_window_includes_current_day(run):
    order_by_day = {1: 1, 30: 1, 31: 2}
    rows = [
        sale(day, order_number=order, order_date=date(2023, 1, day))
        for day, order in order_by_day.items()
    ]
    rolling_df = run("rolling_30_day_sales", raw_sales=rows).drop("country")
    assert [row[1:] for row in collect_tuples(rolling_df)] == [
        (10, 10, 1, 1),
        (10, 20, 1, 1),
        (10, 20, 2, 1),
    ]


def test_revenue_bridge_tracks_customers_month_over_month(run):
    lines = [("A", JANUARY, 10), ("A", FEBRUARY, 14), ("A", MARCH, 11)]
    lines += [(None, JANUARY, 5), (None, MARCH, 7)]
    rows = sales(
        *({"customer_name": c, "order_date": d, "total_amount": a} for c, d, a in lines)
    )
    assert collect_tuples(run("monthly_revenue_bridge", raw_sales=rows)) == [
        (JANUARY, 0, 15, 0, 0, 0, 0, 15),
        (FEBRUARY, 15, 0, 0, 4, 0, 5, 14),
        (MARCH, 14, 0, 7, 0, 3, 0, 18),
        (APRIL, 18, 0, 0, 0, 0, 18, 0),
    ]


def test_rfm_scores_count_strictly_lower_ranked_customers(run):
    lines = [
        ("A", "2024-06-30"),
        ("A", "2024-06-01"),
        ("B", "2024-06-20"),
        ("C", "2024-06-10"),
    ]
    rows = sales(
        *(
            {"customer_name": c, "order_date": d}
            for c, d in [*lines, ("C", "2024-07-01")]
        )
    )
    assert collect_tuples(run("customer_rfm_scores", raw_sales=rows)) == [
        ("A", 0, 2, 20, 4, 4, 4),
        ("B", 10, 1, 10, 2, 1, 1),
        ("C", 20, 1, 10, 1, 1, 1),
    ]


def test_elasticity_is_minus_two_when_doubling_price_quarters_quantity(run):
    lines = [("a", 8, 8), ("a", 2, 4), ("b", 4, 200), ("b", 1, 100), ("b", 1, 0)]
    rows = sales(
        *({"product_code": c, "quantity": q, "total_amount": a} for c, q, a in lines)
    )
    assert collect_tuples(
        run("price_elasticity", raw_sales=[*rows, sale(9, product_line=None)])
    ) == [
        ("Lighting", 4, 2, pytest.approx(-2)),
        (None, 1, 1, None),
    ]
