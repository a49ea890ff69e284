"""Tests for how many times loads scan their input. The invalid records are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderloom.operators import joins
from orderloom.operators.dedup import find_duplicates
from orderloom.plans import ingest
from orderloom.schema import BUSINESS_COLUMNS, SALES_TABLE
from orderloom.sources import sales_table
from orderloom.sources.datasets import read_extract
from orderloom.sources.sales_table import SalesTable, compute_load_bounds
from orderloom.sources.store import Snapshot
from tests.support import (
    make_table_df,
    record,
    sale,
    make_df_from_columns,
    collect_tuples,
    write_data_dir,
)

EDGE_CASE_RECORDS = [
    record(1),
    record(2, customername=None),
    record(3, ordernumber="2"),
    record(4, ordernumber=None),
    record(5, orderdate=""),
    record(6),
    record(6),
]
JULY, AUGUST, SEPTEMBER = (datetime(2024, month, 1) for month in (7, 8, 9))


def with_read_counter(df, column):
    """Return a DataFrame of the same rows and an accumulator incremented on every row read."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_read(_):
        read_counter.add(1)
        return True

    return df.filter(count_read(column)), read_counter


def test_resume_interrupted_ingest_scans_input_once(spark, tmp_path, monkeypatch):
    data_dir = write_data_dir(
        tmp_path, raw_sales=[sale(1)], extract_rows=EDGE_CASE_RECORDS
    )
    records_df, read_counter = with_read_counter(
        read_extract(spark, data_dir), "row_id"
    )
    monkeypatch.setattr(ingest, "read_extract", lambda *_: records_df)
    audit_df = ingest.run_resume_interrupted_ingest(spark, data_dir)
    assert collect_tuples(audit_df) == [
        (date(2023, 3, 1), 3, 2, 3, 3, Decimal("30.00"))
    ]
    assert read_counter.value == len(EDGE_CASE_RECORDS)


def test_precleaned_and_raw_records_load_identically(spark, tmp_path):
    def load_twice(dir_name, df):
        table = SalesTable.from_rows(
            make_table_df(spark, "raw_sales", [sale(1)]), tmp_path / dir_name
        )
        for expected_inserts in (2, 0):
            with table.change() as transaction:
                assert ingest.load_records(transaction, df) == (7, 4, expected_inserts)
        snapshot = table.store.snapshot()
        return [
            collect_tuples(snapshot.read(name).drop("created_at", "loaded_at"))
            for name in snapshot.names()
        ]

    records_df = make_table_df(spark, "extract_rows", EDGE_CASE_RECORDS)
    with ingest.cleaned_once(records_df) as cleaned:
        assert load_twice("cleaned", cleaned) == load_twice("delivered", records_df)


def test_large_load_of_existing_keys_scans_input_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sales_table, "LARGE_LOAD_ROWS", 0)
    monkeypatch.setattr(joins, "BROADCAST_KEY_LIMIT", 0)
    table = SalesTable.from_rows(
        make_table_df(spark, "raw_sales", [sale(1), sale(1 << 40)]), tmp_path
    )
    replayed_df = table.read().select(*BUSINESS_COLUMNS, F.col("id").alias("row_id"))
    incoming_df, read_counter = with_read_counter(replayed_df, "row_id")
    with table.change() as transaction:
        inserted_df = transaction.insert_new(
            incoming_df, ["row_id"], compute_load_bounds(replayed_df, "row_id")
        )
    assert inserted_df.isEmpty() and inserted_df.columns == [
        *replayed_df.columns,
        "id",
        "created_at",
    ]
    assert read_counter.value == 2


def test_find_duplicates_aggregates_once_and_ignores_null_keys(spark, tmp_path):
    keys = [1, 1, 1, 2, 2, None, None, 3, 3]
    times = [1, 1, 2, 3, 3, 4, 5, 6, None]
    make_df_from_columns(spark, key=keys, time=times).write.parquet(
        str(tmp_path / "rows")
    )
    duplicates_df = find_duplicates(
        spark.read.parquet(str(tmp_path / "rows")), ["key"], "time", "first"
    )
    assert collect_tuples(duplicates_df) == [(1, 2, 1)]
    plan = (
        duplicates_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )
    assert plan.count("FileScan") == 2


def test_incremental_loads_count_and_look_up_existing_rows_once(
    spark, tmp_path, monkeypatch
):
    sales_df = make_table_df(spark, "raw_sales", map(sale, [1, 1, 7, 8, 9, 10]))
    table = SalesTable.from_rows(sales_df, tmp_path)
    (folder,) = table.store.snapshot().folders(SALES_TABLE)
    folders_read, original_read = [], Snapshot.read

    def read_spy(snapshot, name, folders=None):
        folders_read.extend(snapshot.folders(name) if folders is None else folders)
        return original_read(snapshot, name, folders)

    monkeypatch.setattr(Snapshot, "read", read_spy)
    later_records = [
        record(0, ordernumber="7.0", received_at=AUGUST),
        record(20, ordernumber="2", received_at=AUGUST),
        record(21, file_name=None, received_at=AUGUST),
        record(22, row_id=None, sales=None, received_at=SEPTEMBER),
    ]
    runs_df = ingest.load_increments(
        table, make_table_df(spark, "extract_rows", EDGE_CASE_RECORDS + later_records)
    )
    assert runs_df.collect() == [
        (JULY.date(), 1, 7, 4, 2, 2, 8),
        (AUGUST.date(), 1, 2, 2, 0, 2, 8),
        (SEPTEMBER.date(), 1, 1, 0, 0, 0, 8),
    ]
    assert table.store.read(ingest.LOADED_DELIVERIES_TABLE).columns == [
        *ingest.DELIVERY_KEY,
        "records",
    ]
    assert folders_read.count(folder) == 2


@pytest.mark.parametrize(
    ("cleared", "last_run"), [(False, (0, 2, 7)), (True, (1, 1, 2))]
)
def test_incremental_loads_see_concurrent_commits_between_runs(
    spark, tmp_path, monkeypatch, cleared, last_run
):
    table = SalesTable.from_rows(
        make_table_df(spark, "raw_sales", map(sale, range(1, 6))), tmp_path / "t"
    )
    raw_records = [record(10), record(20, received_at=AUGUST)]
    raw_records.append(record(21, ordernumber="1", received_at=AUGUST))
    records_df = read_extract(
        spark, write_data_dir(tmp_path / "data", extract_rows=raw_records)
    )
    pushed_filters = []

    def before_run(df, *_):
        scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
        pushed_filters.append(scan.metadata().apply("PushedFilters"))
        if len(pushed_filters) == 2:
            with table.change() as transaction:
                if cleared:
                    transaction.clear()
                transaction.write(make_table_df(spark, "raw_sales", [sale(20)]))
        return df

    monkeypatch.setattr(ingest, "spread_if_few", before_run)
    assert ingest.load_increments(table, records_df).collect()[-1][-3:] == last_run
    assert (
        "LessThanOrEqual(row_id,10)" in pushed_filters[0]
        and "GreaterThanOrEqual(row_id,20)" in pushed_filters[1]
    )
