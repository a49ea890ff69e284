"""Tests that streaming jobs match batch results regardless of micro-batch boundaries or crashes."""

from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.plans.ingest import REJECTED_RECORDS_TABLE
from orderloom.sources.sales_table import ORDER_BLOCK_BITS, SalesTable
from orderloom.sources.store import Snapshot, Store, Transaction
from orderloom.streaming import runner
from orderloom.streaming.monthly_trend import MONTHLY_TREND, start_monthly_trend
from orderloom.streaming.order_assembly import (
    REVISIONS,
    read_deliveries,
    start_order_assembly,
)
from orderloom.streaming.records import REJECT_RATES, start_ingest, start_reject_rates
from orderloom.streaming.status_totals import STATUS_TOTALS, start_status_totals
from orderloom.streaming.top_customers import TOP_CUSTOMERS, start_top_customers
from tests.support import make_table_df, record, sale, settings, staged, collect_tuples


@pytest.fixture
def output(spark, tmp_path):
    return Store(spark, tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a helper that appends rows to the inbox and runs a streaming job until it catches up.

    Set ``crash`` to fail the first attempt just ``"before"`` or ``"after"`` its commit, then restart.
    """
    inbox = str(tmp_path / "inbox")
    original_commit = Transaction.commit

    def run(start_query, table_name, rows, crash=None):
        def crash_on_commit(txn):
            if crash == "after":
                original_commit(txn)
            raise ConnectionError("a made-up crash")

        batch_df = make_table_df(spark, table_name, rows)
        batch_df.coalesce(1).write.mode("append").parquet(inbox)
        stream_df = runner.read_inbox(spark, inbox, batch_df.schema)
        if crash:
            with monkeypatch.context() as patch:
                patch.setattr(Transaction, "commit", crash_on_commit)
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    start_query(stream_df).awaitTermination()
        start_query(stream_df).awaitTermination()

    return run


@pytest.mark.parametrize("crash", ["before", "after"])
def test_ingest_writes_lines_and_rejects_exactly_once(spark, tmp_path, deliver, crash):
    table = SalesTable.create(spark, tmp_path / "table")
    send = partial(deliver, partial(start_ingest, table=table), "extract_rows")
    send([record(1), record(2, sales="x")])
    send(
        [record(3, ordernumber="1"), record(4, ordernumber="2"), record(5, sales="")],
        crash,
    )
    assert [row.order_number for row in table.read().sort("id").collect()] == [1, 2]
    assert collect_tuples(
        table.store.read(REJECTED_RECORDS_TABLE), "row_id", "reject_reason"
    ) == [
        (2, "bad_number"),
        (5, "missing_critical"),
    ]


@pytest.mark.parametrize("crash", ["before", "after"])
def test_monthly_trend_counts_distinct_orders_and_accepts_late_data(
    output, deliver, crash
):
    send = partial(deliver, partial(start_monthly_trend, output=output), "raw_sales")
    send([sale(1), sale(2, order_date="2042-01-01", total_amount=None)])
    send([sale(3, order_number=1), sale(4)], crash)
    assert collect_tuples(output.read(MONTHLY_TREND), "total_orders") == [(1,), (2,)]
    send([sale(5, order_number=4)])
    assert [row[1:] for row in collect_tuples(output.read(MONTHLY_TREND))] == [
        (2, 8, 40, 10, 4),
        (1, 2, None, None, 1),
    ]


def test_reject_rates_count_late_records_by_received_date(output, deliver):
    send = partial(deliver, partial(start_reject_rates, output=output), "extract_rows")
    send([record(1), record(2, received_at=datetime(2024, 12, 1))])
    send([record(3, orderdate="?")], crash="after")
    rates_df = output.read(REJECT_RATES)
    assert collect_tuples(rates_df, "total_rows", "invalid_percentage") == [
        (1, 0),
        (2, 50),
    ]


def test_customer_entering_top_k_includes_earlier_totals(output, deliver):
    send = partial(
        deliver, partial(start_top_customers, output=output, k=2), "staged_sales"
    )
    amounts = {"A": 50, "B": 40, None: 30}
    send(
        [
            staged(amount, customer_name=c, total_amount=amount)
            for c, amount in amounts.items()
        ]
    )
    send(
        [staged(60, order_number=40, customer_name="B", total_amount=999)],
        crash="after",
    )
    assert collect_tuples(output.read(TOP_CUSTOMERS), "total_revenue") == [(40,), (50,)]
    high_numbered_line = staged(
        70, order_number=30, order_line_number=10**6, total_amount=12
    )
    send([high_numbered_line | {"customer_name": None}], crash="before")
    assert collect_tuples(output.read(TOP_CUSTOMERS)) == [
        ("A", "Veldoria", 1, 2, 50, 50, 50),
        (None, "Veldoria", 1, 4, 42, 21, 42),
    ]


def test_stale_correction_does_not_overwrite_newer_one(spark, output, deliver):
    sales_df = make_table_df(
        spark, "raw_sales", [sale(1), sale(2, status="Backordered")]
    )
    start_query = partial(start_status_totals, sales=sales_df, output=output)
    send = partial(deliver, start_query, "staged_sales")
    send([staged(9, order_number=2, status="Returned", total_amount=None)])
    assert collect_tuples(output.read(STATUS_TOTALS)) == [
        ("Open", 1, 2, 10),
        ("Returned", 1, 2, 0),
    ]
    send(
        [staged(5, order_number=2), staged(6, order_number=1, status=None)],
        crash="after",
    )
    assert collect_tuples(output.read(STATUS_TOTALS)) == [
        ("Returned", 1, 2, 0),
        (None, 1, 2, 10),
    ]


def test_late_row_merges_two_delivery_sessions(output, deliver):
    def make_line(line_number, minutes):
        staged_at = datetime(2024, 7, 1) + timedelta(minutes=minutes)
        return staged(
            minutes, order_number=1, order_line_number=line_number, staged_at=staged_at
        )

    send = partial(
        deliver, partial(start_order_assembly, output=output), "staged_sales"
    )
    send([make_line(1, minutes=10), make_line(2, minutes=70), staged(99)])
    assert collect_tuples(read_deliveries(output), "order_number") == [
        (1,),
        (1,),
        (99,),
    ]
    send([make_line(1, minutes=40)], crash="before")
    assert collect_tuples(read_deliveries(output).filter("order_number = 1")) == [
        (1, datetime(2024, 7, 1, 0, 10), datetime(2024, 7, 1, 1, 10), 3, 2)
    ]
    assert read_deliveries(output).count() == 2


def test_delivery_session_spans_line_ranges_of_large_order(output, deliver):
    timestamps = {
        minutes: datetime(2024, 7, 1) + timedelta(minutes=minutes)
        for minutes in range(200)
    }
    line_numbers = {0: 1, 25: 10**6, 50: 1, 55: -(10**6), 120: 10**6}
    rows = [
        staged(
            minutes,
            order_number=1,
            order_line_number=line_number,
            staged_at=timestamps[minutes],
        )
        for minutes, line_number in line_numbers.items()
    ]
    deliver(partial(start_order_assembly, output=output), "staged_sales", rows)
    assert collect_tuples(read_deliveries(output)) == [
        (1, timestamps[0], timestamps[55], 4, 3),
        (1, timestamps[120], timestamps[120], 1, 1),
    ]


@pytest.mark.parametrize(
    "job", ["ingest", "status_totals", "top_customers", "order_assembly"]
)
def test_rows_read_per_trigger_stay_constant_as_history_grows(
    spark, output, deliver, monkeypatch, job
):
    start_functions = {
        "ingest": partial(
            start_ingest, table=SalesTable.create(spark, output.location)
        ),
        "status_totals": partial(
            start_status_totals,
            sales=make_table_df(spark, "raw_sales", []),
            output=output,
        ),
        "top_customers": partial(start_top_customers, output=output),
        "order_assembly": partial(start_order_assembly, output=output),
    }
    table_name, make_row = (
        ("extract_rows", record) if job == "ingest" else ("staged_sales", staged)
    )
    original_read = Snapshot.read
    read_dfs = []
    rows_read = []
    monkeypatch.setattr(
        Snapshot,
        "read",
        lambda *args: read_dfs.append(original_read(*args)) or read_dfs[-1],
    )
    for trigger in range(4):
        # Resend the first order with the new ones so the incoming key range spans all stored keys.
        orders = [
            0,
            *range(trigger << ORDER_BLOCK_BITS, (trigger << ORDER_BLOCK_BITS) + 20),
        ]
        read_dfs.clear()
        deliver(start_functions[job], table_name, map(make_row, set(orders)))
        rows_read.append(sum(df.count() for df in read_dfs))
    assert rows_read[1] == rows_read[2] == rows_read[3] <= 20


def test_compaction_limits_folder_count_and_drops_old_revisions(
    output, deliver, monkeypatch
):
    monkeypatch.setattr(runner, "MOST_FOLDERS", 2)
    for number in range(3):
        row = staged(number, order_number=1, order_line_number=number)
        deliver(partial(start_order_assembly, output=output), "staged_sales", [row])
    assert (
        len(output.snapshot().folders(REVISIONS)) == output.read(REVISIONS).count() == 1
    )
    assert collect_tuples(read_deliveries(output), "total_rows", "distinct_lines") == [
        (3, 3)
    ]


def test_ingest_compacts_small_folders(spark, tmp_path, deliver, monkeypatch):
    monkeypatch.setattr(runner, "MOST_FOLDERS", 2)
    table = SalesTable.create(spark, tmp_path / "table")
    for row_id in (10, 20, 30):
        rows = [record(row_id), record(row_id + 1, sales="x")]
        deliver(partial(start_ingest, table=table), "extract_rows", rows)
    snapshot = table.store.snapshot()
    assert max(len(snapshot.folders(name)) for name in snapshot.names()) == 1
    assert table.read().count() == snapshot.read(REJECTED_RECORDS_TABLE).count() == 3


def test_session_gaps_are_independent_of_time_zone(spark, output, deliver):
    timestamps = [datetime(2024, 3, 31, 1, 50), datetime(2024, 3, 31, 2, 10)]
    rows = [staged(n, order_number=1, staged_at=ts) for n, ts in enumerate(timestamps)]
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        deliver(partial(start_order_assembly, output=output), "staged_sales", rows)
    assert collect_tuples(read_deliveries(output)) == [(1, *timestamps, 2, 1)]
