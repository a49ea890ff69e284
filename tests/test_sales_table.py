"""Tests for the stored sales table and the loads that write to it."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderloom.functions.dates import guess_date, lenient_date
from orderloom.operators import dedup, joins
from orderloom.plans import ingest, publishing, reports, staged_loads
from orderloom.plans.audits import table_changes
from orderloom.plans.layout import (
    partition_by_month,
    run_create_sales_table,
    run_describe_table,
)
from orderloom.schema import SALES_RULES, SALES_SCHEMA, Rule
from orderloom.sources import filesystem, sales_table
from orderloom.sources.datasets import read_sales
from orderloom.sources.sales_table import ORDER_BLOCK_BITS, SalesTable
from orderloom.sources.store import Store
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    LARGE_DATA_CONF,
    HEADER,
    csv_line,
    make_table_df,
    record,
    sale,
    settings,
    staged,
    collect_tuples,
    write_csv,
)

LOAD_TIME = datetime(2025, 1, 1, 2)
JANUARY, FEBRUARY, MARCH = (date(2023, month, 1) for month in (1, 2, 3))


@pytest.fixture(params=[False, True], ids=["plain", "by_month"])
def table(request, spark, tmp_path):
    rows = [sale(1, order_date=JANUARY), sale(2, order_date=FEBRUARY)]
    return SalesTable.from_rows(
        make_table_df(spark, "raw_sales", rows), tmp_path / "t", request.param
    )


@pytest.fixture
def monthly(spark, tmp_path):
    rows = [
        sale(n, order_date=day)
        for n, day in enumerate([JANUARY, FEBRUARY, MARCH], start=1)
    ]
    return SalesTable.from_rows(
        make_table_df(spark, "raw_sales", rows), tmp_path / "t", by_month=True
    )


def make_staged_df(spark, *rows):
    return make_table_df(spark, "staged_sales", rows)


def test_create_drops_existing_rows_and_side_tables(spark, table):
    staged_loads.append_ignore_conflicts(
        table, make_staged_df(spark, staged(5, quantity=0))
    )
    created = SalesTable.create(spark, table.store.location)
    assert created.read().columns == SALES_SCHEMA.names
    assert created.read().count() == 0
    assert created.store.snapshot().names() == ["raw_sales"]


def test_create_job_lists_columns_in_schema_order(spark, data_dirs):
    columns = run_create_sales_table(spark, data_dirs["odd"]).collect()
    assert [(c.ordinal_position, c.column_name) for c in columns] == list(
        enumerate(SALES_SCHEMA.names, start=1)
    )
    required = [c.column_name for c in columns if c.is_nullable == "NO"]
    assert required == [
        "id",
        "order_number",
        "order_line_number",
        "order_date",
        "product_code",
    ]
    assert columns[10] == ("raw_sales", 11, "unit_price", "decimal(10,2)", "YES")


def test_describe_counts_nulls_per_column(spark, data_dirs):
    rows = generate_edge_case_tables()["raw_sales"]
    null_counts = [
        sum(row[name] is None for row in rows) for name in SALES_SCHEMA.names
    ]
    column_stats = run_describe_table(spark, data_dirs["odd"]).collect()
    assert [column.null_rows for column in column_stats] == null_counts


def test_append_skips_conflicts_and_is_idempotent(spark, table):
    before = collect_tuples(table.read())
    staged_df = make_staged_df(
        spark,
        staged(10, order_number=1, status="Returned"),
        staged(11, order_number=9, quantity=0, deal_size="d" * 21),
        staged(12, order_number=9, total_amount="2.675"),
        staged(13, order_number=9),
    )
    inserted_df = staged_loads.append_ignore_conflicts(table, staged_df, LOAD_TIME)
    assert collect_tuples(inserted_df, "stage_id", "total_amount", "created_at") == [
        (12, Decimal("2.68"), LOAD_TIME)
    ]
    assert collect_tuples(
        table.store.read(staged_loads.INVALID_ROWS_TABLE), "stage_id", "broken_rules"
    ) == [(11, [("range", "quantity"), ("length", "deal_size")])]
    assert staged_loads.append_ignore_conflicts(table, staged_df).count() == 0
    assert collect_tuples(table.read()) == [
        *before,
        *collect_tuples(inserted_df, *SALES_SCHEMA.names),
    ]


@pytest.mark.parametrize("step", [3, 2**57], ids=["close", "spread"])
def test_new_ids_follow_existing_ids_in_input_order(spark, monthly, step):
    rows = [staged(n * step, order_number=200 - n) for n in range(-50, 50)]
    with settings(spark, LARGE_DATA_CONF):
        staged_loads.append_ignore_conflicts(
            monthly, make_staged_df(spark, *reversed(rows))
        )
    staged_loads.append_ignore_conflicts(
        monthly, make_staged_df(spark, staged(-(2**63), order_number=7))
    )
    ids, orders = zip(*collect_tuples(monthly.read(), "id", "order_number"))
    assert len(set(ids)) == len(ids)
    assert list(orders) == [1, 2, 3, *(row["order_number"] for row in rows), 7]


def test_outlier_stage_id_does_not_shift_or_waste_ids(spark, tmp_path):
    def assign_ids(name, *stage_ids):
        rows = (
            staged(stage_id, order_number=n) for n, stage_id in enumerate(stage_ids)
        )
        table = SalesTable.create(spark, tmp_path / name)
        return collect_tuples(
            staged_loads.append_ignore_conflicts(table, make_staged_df(spark, *rows)),
            "id",
        )

    assert assign_ids("near", 10, 12, 17) == [(1,), (3,), (8,)]
    assert assign_ids("far", 10, 12, 17, 2**62) == [(1,), (3,), (8,), (9,)]


def test_surrogate_id_job_assigns_increasing_ids_and_one_timestamp(spark, data_dirs):
    inserted_rows = (
        staged_loads.run_assign_surrogate_id(spark, data_dirs["odd"])
        .sort("stage_id")
        .collect()
    )
    ids = [row.id for row in inserted_rows]
    assert ids == sorted(set(ids))
    assert ids[0] > read_sales(spark, data_dirs["odd"]).agg(F.max("id")).first()[0]
    assert {row.created_at for row in inserted_rows} == {LOAD_TIME}


def test_rule_violation_fails_entire_load(spark, tmp_path):
    rules = [*SALES_RULES, Rule("allowed", "status", "status <> 'Lost'")]
    table = SalesTable.create(spark, tmp_path, rules=rules)
    with pytest.raises(
        PySparkException, match="allowed of status"
    ), table.change() as txn:
        txn.insert_new(
            make_staged_df(spark, staged(1), staged(2, status="Lost")), ["stage_id"]
        )
    assert table.read().count() == 0


def test_load_succeeds_after_task_retries(spark, monthly):
    @F.udf("boolean")
    def fail_first_attempt(_):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a made-up loss of the executor")
        return True

    records_df = make_table_df(
        spark, "extract_rows", map(record, range(1, 9))
    ).coalesce(2)
    with monthly.change() as txn:
        counts = ingest.load_records(
            txn, records_df.filter(fail_first_attempt("row_id"))
        )
    assert counts == (8, 8, 5)
    assert collect_tuples(monthly.read(), "order_number") == [(n,) for n in range(1, 9)]


def test_uncommitted_load_is_invisible_and_needs_no_cleanup(spark, table):
    records_df = make_table_df(
        spark, "extract_rows", [record(2), record(3), record(4, sales="x")]
    )
    uncommitted_txn = table.change()
    assert ingest.load_records(uncommitted_txn, records_df).rows_inserted == 1
    assert table.read().count() == 2
    assert ingest.REJECTED_RECORDS_TABLE not in table.store.snapshot()
    with table.change() as txn:
        ingest.load_records(txn, records_df)
    assert collect_tuples(table.read(), "order_number") == [(1,), (2,), (3,)]
    assert table.store.read(ingest.REJECTED_RECORDS_TABLE).count() == 1


def test_large_load_shuffles_only_rows_with_duplicate_keys(spark, monthly, monkeypatch):
    shuffled_counts = []

    def track_row_counts(func):
        return lambda df, *args: shuffled_counts.append(df.count()) or func(df, *args)

    monkeypatch.setattr(sales_table, "LARGE_LOAD_ROWS", 0)
    monkeypatch.setattr(sales_table, "keep_first", track_row_counts(dedup.keep_first))
    monkeypatch.setattr(dedup, "lookup", track_row_counts(joins.lookup))
    duplicate = record(100, ordernumber="7", status="Resent")
    records_df = make_table_df(
        spark, "extract_rows", [*map(record, range(1, 100)), duplicate]
    )
    for expected_inserts in (96, 0):
        with monthly.change() as txn:
            assert ingest.load_records(txn, records_df) == (100, 99, expected_inserts)
    assert sorted(shuffled_counts) == [0, 2, 2, 2]
    assert collect_tuples(monthly.read(), "order_number", "status") == [
        (n, "Open") for n in range(1, 100)
    ]
    assert collect_tuples(
        monthly.store.read(ingest.DUPLICATE_LINES_TABLE), "row_id", "kept_row_id"
    ) == [(100, 7)]


def test_large_load_deduplicates_and_validates_despite_hash_collisions(
    spark, monthly, monkeypatch
):
    monkeypatch.setattr(sales_table, "LARGE_LOAD_ROWS", 0)
    monkeypatch.setattr(joins, "SCREEN_WORDS", 1)
    duplicates = [
        staged(100 + n, order_number=n, status="Resent") for n in range(1, 40)
    ]
    with monthly.change() as txn:
        txn.insert_new(
            make_staged_df(spark, *duplicates, *map(staged, range(1, 100))),
            ["stage_id"],
        )
    assert collect_tuples(monthly.read(), "order_number", "status") == [
        (n, "Open") for n in range(1, 100)
    ]
    with pytest.raises(PySparkException, match="of quantity"), monthly.change() as txn:
        txn.insert_new(make_staged_df(spark, staged(1, quantity=0)), ["stage_id"])


def test_upsert_preserves_ids_and_is_idempotent(spark, table):
    before = collect_tuples(table.read(), "id", "created_at")
    staged_df = make_staged_df(
        spark,
        staged(10, order_number=1, status="Returned"),
        staged(11, order_number=1, status=None),
        staged(12, order_number=1, quantity=0),
        staged(13),
    )
    merged_df = staged_loads.upsert_corrections(table, staged_df, LOAD_TIME)
    assert collect_tuples(merged_df, "order_number", "status", "action") == [
        (1, None, "updated"),
        (2, "Open", "unchanged"),
        (13, "Open", "inserted"),
    ]
    after = collect_tuples(table.read())
    assert [(row[0], row[-1]) for row in after] == [
        *before,
        (table.last_id(), LOAD_TIME),
    ]
    assert (
        collect_tuples(staged_loads.upsert_corrections(table, staged_df), "action")
        == [("unchanged",)] * 3
    )
    assert collect_tuples(table.read()) == after


def test_upsert_rewrites_only_changed_month_partitions(spark, monthly):
    files_before = set(monthly.read().inputFiles())
    unchanged = staged(1, order_date=JANUARY)
    corrected = staged(2, order_date=FEBRUARY, quantity=9)
    staged_loads.upsert_corrections(
        monthly, make_staged_df(spark, unchanged, corrected)
    )
    (replaced_file,) = files_before - set(monthly.read().inputFiles())
    assert "2023-02-01" in replaced_file


def test_upsert_rewrites_only_changed_order_blocks_in_default_layout(spark, tmp_path):
    orders = [n << ORDER_BLOCK_BITS for n in range(1, 6)]
    table = SalesTable.from_rows(
        make_table_df(spark, "raw_sales", map(sale, orders)), tmp_path
    )
    files_before = set(table.read().inputFiles())
    staged_loads.upsert_corrections(table, make_staged_df(spark, *map(staged, orders)))
    assert set(table.read().inputFiles()) == files_before
    staged_loads.upsert_corrections(
        table, make_staged_df(spark, staged(orders[2], quantity=9))
    )
    (replaced_file,) = files_before - set(table.read().inputFiles())
    assert "order_block=3/" in replaced_file
    assert [row.quantity for row in table.read().sort("id").collect()] == [
        2,
        2,
        9,
        2,
        2,
    ]


def test_rolled_back_batch_inserts_no_rows_and_reserves_no_keys(spark, monthly):
    staged_df = make_staged_df(
        spark,
        staged(1, batch_id=1, order_number=7),
        staged(2, batch_id=1, order_number=8),
        staged(3, batch_id=1, order_number=1, quantity=0),
        staged(4, batch_id=3, order_number=7, status="third"),
        staged(5, batch_id=2, order_number=7, status="second"),
    )
    assert collect_tuples(staged_loads.load_batches(monthly, staged_df)) == [
        (1, "rolled_back", 3, 1, 0, 0, 3),
        (2, "committed", 1, 0, 1, 0, 4),
        (3, "committed", 1, 0, 0, 1, 4),
    ]
    assert collect_tuples(
        monthly.read().filter("id > 3"), "order_number", "status"
    ) == [(7, "second")]


def test_ingest_records_skipped_input_in_side_tables(spark, monthly, tmp_path, caplog):
    lines = [csv_line(1), csv_line(8), csv_line(9, sales="-1"), '"']
    write_csv(tmp_path / "in/a.csv", HEADER, *lines)
    write_csv(
        tmp_path / "in/b.csv", HEADER, csv_line(8, status="Returned"), csv_line(7)
    )
    write_csv(tmp_path / "in/c.csv", "something else")
    summary_df = ingest.ingest_csv(
        spark, str(tmp_path / "in"), monthly.store.location, LOAD_TIME
    )
    assert collect_tuples(summary_df) == [
        (5, 3, 2, 5, JANUARY, date(2023, 3, 15), 50, 1, 1)
    ]
    assert "1 file(s) weren't loaded" in caplog.text
    inserted_df = (
        monthly.read().filter("id > 3").sort("id").select("order_number", "created_at")
    )
    assert inserted_df.collect() == [(8, LOAD_TIME), (7, LOAD_TIME)]

    read_table = monthly.store.read
    assert collect_tuples(
        read_table(ingest.REJECTED_RECORDS_TABLE), "line_no", "sales", "reject_reason"
    ) == [(4, "-1", "out_of_range")]
    duplicates_df = read_table(ingest.DUPLICATE_LINES_TABLE)
    assert collect_tuples(
        duplicates_df, "file_name", "line_no", "status", "reject_reason", "kept_row_id"
    ) == [("b.csv", 2, "Returned", "duplicate", 3)]
    assert collect_tuples(
        read_table(ingest.MALFORMED_LINES_TABLE), "file_name", "line"
    ) == [("a.csv", '"')]
    assert collect_tuples(
        read_table(ingest.FILE_LOG_TABLE).filter("NOT loadable"), "file_name"
    ) == [("c.csv",)]

    rerun_df = ingest.ingest_csv(spark, str(tmp_path / "in"), monthly.store.location)
    assert collect_tuples(rerun_df, "rows_inserted", "total_records") == [(0, 5)]


def test_loads_are_idempotent_across_tables(spark, table, tmp_path):
    write_csv(
        tmp_path / "in/b.csv",
        HEADER,
        csv_line(8),
        csv_line(8),
        csv_line(9, sales="x"),
        '"',
    )

    def load():
        ingest.ingest_csv(spark, str(tmp_path / "in"), table.store.location)
        log_df = staged_loads.load_batches(
            table, make_staged_df(spark, staged(5, quantity=0), staged(6))
        )
        assert collect_tuples(log_df, "outcome", "rows_invalid") == [("rolled_back", 1)]
        snapshot = table.store.snapshot()
        return {
            name: snapshot.folders(name)
            for name in set(snapshot.names()) - {"batch_log"}
        }

    initial_folders = load()
    assert len(initial_folders) == 6 and all(initial_folders.values())
    assert load() == initial_folders
    # Adding a file whose name sorts first shifts every row ID.
    write_csv(tmp_path / "in/a.csv", HEADER, csv_line(1))
    assert [
        name for name, folders in load().items() if folders != initial_folders[name]
    ] == [ingest.FILE_LOG_TABLE]


def test_rebuild_logs_every_file_and_preserves_partitioning_and_rules(spark, tmp_path):
    for name in ("good.csv", "_july.csv", ".x.csv", "_old/kept.csv"):
        write_csv(tmp_path / "in" / name, HEADER, csv_line(1))
    write_csv(tmp_path / "in/empty.csv")
    write_csv(tmp_path / "in/marked.csv", f"\xef\xbb\xbf{HEADER}", csv_line(2))
    rules = [*SALES_RULES, Rule("allowed", "status", "status <> 'Lost'")]
    table = SalesTable.create(spark, tmp_path / "t", by_month=True, rules=rules)
    ingest.rebuild_from_csv(
        spark, str(tmp_path / "in"), table.store.location, str(tmp_path / "r")
    )
    assert collect_tuples(
        table.store.read(ingest.FILE_LOG_TABLE), "file_name", "loadable", "reason"
    ) == [
        (".x.csv", False, "hidden_name"),
        ("_july.csv", False, "hidden_name"),
        ("_old/kept.csv", False, "hidden_name"),
        ("empty.csv", False, "empty_file"),
        ("good.csv", True, None),
        ("marked.csv", False, "missing_columns"),
    ]
    assert ["sales_month=2023-03-01" in file for file in table.read().inputFiles()] == [
        True
    ]
    assert table.change().rules == rules


def test_lenient_dates_and_multiline_records_are_opt_in(spark, tmp_path):
    dates = ["2003-02-24 1:30 PM", "2/24/2003 1:30 PM", '"February 24, 2003"', "now"]
    lines = [csv_line(number, orderdate=text) for number, text in enumerate(dates)]
    lines += [
        csv_line(4, orderdate="24 Feb 2003", sales="x"),
        csv_line(5, country='"Vel\ndoria"'),
    ]
    write_csv(tmp_path / "in/a.csv", HEADER, *lines)
    table = SalesTable.create(spark, tmp_path / "t")
    load = partial(ingest.ingest_csv, spark, str(tmp_path / "in"), table.store.location)
    assert collect_tuples(load(), "rows_inserted") == [(0,)]
    load(other_dates=guess_date, multi_line=True)
    assert collect_tuples(table.read(), "order_date", "country") == [
        *[(date(2003, 2, 24), "Veldoria")] * 3,
        (date(2023, 3, 15), "Vel\ndoria"),
    ]
    inferred_df = table.store.read(ingest.INFERRED_DATES_TABLE).dropna(subset="reading")
    assert collect_tuples(inferred_df, "line_no", "orderdate") == [
        (line_no, text.strip('"')) for line_no, text in enumerate(dates[:3], start=2)
    ]
    rejected_df = table.store.read(ingest.REJECTED_RECORDS_TABLE).filter(
        "reject_reason = 'bad_number'"
    )
    assert collect_tuples(rejected_df, "orderdate") == [("24 Feb 2003",)]


def test_append_records_returns_date_parsing_metadata(spark, tmp_path):
    date_strings = ["2/4/2003", " 04-Feb-2003 ", "37656", "February 30, 2003"]
    records = [
        record(row_id, orderdate=text) for row_id, text in enumerate(date_strings)
    ]
    table = SalesTable.create(spark, tmp_path)
    load = partial(
        ingest.append_records, table, make_table_df(spark, "extract_rows", records)
    )
    columns = ["row_id", "order_date", "date_text", "date_guessed"]
    assert collect_tuples(load(), *columns) == [
        (0, date(2003, 2, 4), date_strings[0], False)
    ]
    inserted_df = load(other_dates=lenient_date)
    assert collect_tuples(inserted_df, *columns) == [
        (1, date(2003, 2, 4), date_strings[1], True)
    ]
    assert load(other_dates=lenient_date).isEmpty()
    inferred_df = table.store.read(ingest.INFERRED_DATES_TABLE)
    assert collect_tuples(inferred_df, "orderdate", "reading") == [
        (date_strings[1], "dashed_month_name")
    ]
    assert collect_tuples(
        table.store.read(ingest.REJECTED_RECORDS_TABLE), "row_id"
    ) == [(1,), (2,), (3,)]


def test_append_csv_returns_source_file_and_line_number(spark, tmp_path):
    write_csv(
        tmp_path / "in/a.csv", HEADER, csv_line(1, country='"Vel\ndoria"'), csv_line(2)
    )
    write_csv(tmp_path / "in/b.csv", HEADER, csv_line(2), csv_line(3))
    table = SalesTable.create(spark, tmp_path / "t")
    load = partial(ingest.append_csv, table, str(tmp_path / "in"), multi_line=True)
    assert collect_tuples(load(), "order_number", "file_name", "line_no") == [
        (1, "a.csv", 2),
        (2, "a.csv", 4),
        (3, "b.csv", 3),
    ]
    assert load().isEmpty()


def test_incremental_load_processes_each_delivery_once_even_if_late(spark, monthly):
    july = datetime(2024, 7, 9)
    august = datetime(2024, 8, 9)
    initial_records = [record(5, received_at=august), record(1, received_at=august)]
    late_records = [
        record(6, received_at=july),
        record(4, received_at=july, ordernumber="5"),
    ]
    ingest.load_increments(
        monthly, make_table_df(spark, "extract_rows", initial_records)
    )
    all_records_df = make_table_df(
        spark, "extract_rows", initial_records + late_records
    )
    assert ingest.load_increments(monthly, all_records_df).collect() == [
        (date(2024, 8, 1), 1, 2, 2, 1, 1, 4),
        (date(2024, 7, 1), 1, 2, 2, 1, 1, 5),
    ]
    version = monthly.store.snapshot().version
    assert ingest.load_increments(monthly, all_records_df).count() == 2
    assert monthly.store.snapshot().version == version


def test_partition_by_month_preserves_rows(spark, data_dirs, tmp_path):
    table = SalesTable.from_parquet(
        spark, tmp_path, f"{data_dirs['odd']}/raw_sales.parquet"
    )
    partition_by_month(table)
    partition_by_month(table, sort_by=["product_code"])
    assert collect_tuples(table.read()) == collect_tuples(
        read_sales(spark, data_dirs["odd"])
    )
    codes = [
        row.product_code for row in table.read(JANUARY, date(2023, 1, 31)).collect()
    ]
    assert len(set(codes)) > 1 and codes == sorted(codes)


def test_compaction_merges_folders_of_all_tables(spark, table):
    for stage_id in (7, 8):
        staged_df = make_staged_df(
            spark, staged(stage_id), staged(-stage_id, quantity=0)
        )
        staged_loads.append_ignore_conflicts(table, staged_df)
    before = table.store.snapshot()
    with table.change() as txn:
        txn.compact()
    for name in before.names():
        assert txn.schema(name) == before.schema(name)
        assert collect_tuples(txn.read(name)) == collect_tuples(before.read(name))
        assert len(txn.folders(name)) < len(before.folders(name))


def test_date_range_read_prunes_month_partitions(monthly):
    df = monthly.read(date(2023, 2, 1), date(2023, 2, 20))
    assert ["2023-02-01" in file for file in df.inputFiles()] == [True]
    assert collect_tuples(df, "id") == [(2,)]
    assert collect_tuples(monthly.read(start=date(2023, 2, 2)), "id") == [(3,)]


def test_replace_month_overwrites_single_partition(spark, monthly):
    before = monthly.store.snapshot()
    with monthly.change() as txn:
        txn.replace_month(MARCH, make_table_df(spark, "raw_sales", [sale(30)]))
    changes_df = table_changes(before, monthly.store.snapshot())
    assert collect_tuples(changes_df, "order_number", "change") == [
        (3, "deleted"),
        (30, "inserted"),
    ]
    assert all("2023-03-01" in file for file in changes_df.inputFiles())
    with pytest.raises(
        PySparkException, match="not of 2023-01"
    ), monthly.change() as txn:
        txn.replace_month(JANUARY, make_table_df(spark, "raw_sales", [sale(31)]))


def test_republishing_overwrites_reports(spark, monthly, tmp_path):
    output = Store(spark, tmp_path / "reports")
    publishing.publish_reports(spark, monthly.store.location, output.location)
    staged_loads.append_ignore_conflicts(
        monthly, make_staged_df(spark, staged(9, country="Lusmeria"))
    )
    publishing.publish_reports(spark, monthly.store.location, output.location)
    for name, report in publishing.REPORTS.items():
        published_df = output.read(name).sort("row_position").drop("row_position")
        assert published_df.collect() == report.build(monthly.read()).collect()


def test_refresh_recomputes_only_changed_months(spark, monthly, tmp_path, monkeypatch):
    output = Store(spark, tmp_path / "reports")

    def refresh_and_get_months():
        trend_df = publishing.refresh_monthly_trend(monthly, output)
        expected_df = reports.monthly_sales_trend(monthly.read())
        assert trend_df.drop("refreshed").collect() == expected_df.collect()
        return [row.sales_month for row in trend_df.collect() if row.refreshed]

    assert refresh_and_get_months() == [JANUARY, FEBRUARY, MARCH]
    assert refresh_and_get_months() == []
    second_line = staged(9, order_number=1, order_line_number=2, order_date=JANUARY)
    staged_loads.append_ignore_conflicts(
        monthly, make_staged_df(spark, second_line, staged(3))
    )
    assert refresh_and_get_months() == [JANUARY]
    staged_loads.upsert_corrections(
        monthly, make_staged_df(spark, staged(2, order_date=MARCH))
    )
    assert refresh_and_get_months() == [MARCH]

    staged_loads.upsert_corrections(
        monthly, make_staged_df(spark, staged(2, total_amount=1))
    )
    original_exists = filesystem.exists
    deleted_folders = tuple(monthly.store.unused_folders())
    monkeypatch.setattr(
        filesystem,
        "exists",
        lambda spark, path: original_exists(spark, path)
        and not path.startswith(deleted_folders),
    )
    assert refresh_and_get_months() == [JANUARY, MARCH]
