"""Tests for distribution drift between a feed and stored sales, using hand-computed distances."""

from datetime import date, datetime

from orderloom.plans.drift import feed_drift, run_feed_drift_report
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    make_table_df,
    record,
    sale,
    settings,
    collect_tuples,
)


def test_computes_drift_distances_per_month(spark):
    sales = [
        sale(1, quantity=1, status="Open", deal_size=None, unit_price=None),
        sale(2, quantity=2, status="Open", deal_size=None, unit_price=None),
        sale(3, quantity=3, status="Returned", deal_size=None, unit_price=None),
        sale(4, quantity=9, status=None, deal_size=None, unit_price=None),
    ]
    end_of_august = datetime(2024, 8, 31, 23, 59)
    records = [
        record(1, quantityordered="4", status="Open"),
        record(2, quantityordered="9", status="open"),
        record(3, quantityordered="1", received_at=end_of_august),
        record(4, ordernumber="1", received_at=end_of_august),
        record(5, orderdate="never", received_at=datetime(2024, 9, 1)),
    ]
    report_df = feed_drift(
        make_table_df(spark, "extract_rows", records),
        make_table_df(spark, "raw_sales", sales),
    )
    metrics = {
        (month, column): tuple(values)
        for month, column, *values in collect_tuples(report_df)
    }
    july, august = date(2024, 7, 1), date(2024, 8, 1)
    assert len(metrics) == 16
    # The largest CDF gap is just below 4: 0 for the feed versus 3/4 for the stored quantities.
    assert metrics[july, "quantity"] == (2, None, 0.75)
    # The largest CDF gap is at 1: 1 for the feed versus 1/4 for the stored quantities.
    assert metrics[august, "quantity"] == (1, None, 0.75)
    assert metrics[july, "status"] == (2, 1, 0.5)
    assert metrics[august, "status"] == (1, 0, 1 / 3)
    assert metrics[july, "country"] == (2, 0, 0.0)
    assert metrics[july, "total_amount"] == (2, None, 0.0)
    assert metrics[july, "deal_size"] == (2, 2, None)
    assert metrics[july, "unit_price"] == (2, None, None)


def test_drift_report_matches_sql_with_multiple_partitions(spark, data_dirs):
    with settings(spark, LARGE_DATA_CONF):
        report_df = run_feed_drift_report(spark, data_dirs["sf0.001"])
        assert_matches_sql(report_df, data_dirs["sf0.001"], "feed_drift_report")
