"""Tests for reading CSV files. The malformed lines are synthetic."""

import csv
import gzip
import io
from random import Random

import pytest

from orderloom.functions.text import MISSING_TOKENS
from orderloom.operators import joins, skew
from orderloom.schema import FIELDS
from orderloom.sources.csv_archive import restore_csv_files
from orderloom.sources.csv_files import (
    HEADER_NAMES,
    CsvReadError,
    check_files,
    read_csv_folder,
)
from tests.support import (
    LARGE_DATA_CONF,
    HEADER,
    make_archive_rows,
    csv_line,
    make_table_df,
    settings,
    collect_tuples,
    write_csv,
)


@pytest.mark.parametrize("shuffled", [False, True])
def test_csv_round_trip_preserves_order_across_input_splits(
    spark, tmp_path, monkeypatch, shuffled
):
    if shuffled:
        monkeypatch.setattr(skew, "FEWEST_ROWS_PER_TASK", 10)
        monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    rng, expected = Random(3), []
    for file_name, quoting in [("B.csv", csv.QUOTE_ALL), ("a.csv", csv.QUOTE_MINIMAL)]:
        header = rng.sample([*HEADER_NAMES, "REMARKS"], 13)
        buffer = io.StringIO()
        writer = csv.DictWriter(buffer, header, quoting=quoting)
        writer.writeheader()
        for line_no in range(2, 150):
            row = {
                key: "".join(rng.choices('NA ,"\\é\x85', k=line_no % 6))
                for key in header
            }
            writer.writerow(row)
            fields = (
                None if row[key] in MISSING_TOKENS else row[key] for key in HEADER_NAMES
            )
            expected.append((file_name, line_no, *fields))
        (tmp_path / file_name).write_bytes(buffer.getvalue().encode("latin-1"))
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "700", **LARGE_DATA_CONF}
    ):
        records_df = read_csv_folder(spark, str(tmp_path)).records
        assert [row[1:] for row in collect_tuples(records_df)] == expected
        assert records_df.select("row_id").distinct().count() == len(expected)


def test_quote_parsing_matches_stdlib_csv(spark, tmp_path):
    rng = Random(4)
    lines = [
        "".join(rng.choices('"",,,a \\', k=rng.randint(4, 30))) for _ in range(2000)
    ]
    write_csv(tmp_path / "a.csv", HEADER, *lines)
    expected = []
    for line_no, line in enumerate(lines, start=2):
        fields = [field or None for field in next(csv.reader([line]))]
        if line.strip() and line.count('"') % 2 == 0 and len(fields) <= 12:
            expected.append((line_no, *fields, *[None] * (12 - len(fields))))
    assert (
        collect_tuples(
            read_csv_folder(spark, str(tmp_path)).records, "line_no", *FIELDS
        )
        == expected
    )


def test_malformed_lines_are_separated_and_counted(spark, tmp_path):
    unclosed_quote_line = csv_line(2, country='"Vel')
    extra_field_line = csv_line(3) + ",x"
    write_csv(
        tmp_path / "good.csv",
        "",
        HEADER,
        csv_line(1),
        unclosed_quote_line,
        " ",
        extra_field_line,
        "4,1",
        HEADER,
    )
    write_csv(tmp_path / "old/bad.csv", HEADER.replace(",SALES", ";SALES"), csv_line(5))
    result = read_csv_folder(spark, str(tmp_path))
    assert collect_tuples(result.records, "line_no", "ordernumber", "dealsize") == [
        (3, "1", "Small"),
        (7, "4", None),
        (8, "ORDERNUMBER", "DEALSIZE"),
    ]
    assert collect_tuples(result.malformed, "line_no", "line", "reason") == [
        (4, unclosed_quote_line, "unbalanced_quotes"),
        (6, extra_field_line, "too_many_fields"),
    ]
    assert collect_tuples(result.files) == [
        ("good.csv", True, "", 5, 2, 1, None),
        ("old/bad.csv", False, "PRICEEACH,SALES", 1, None, None, "missing_columns"),
    ]


@pytest.mark.parametrize("multi_line", [False, True])
def test_file_report_does_not_rescan_lines(spark, tmp_path, multi_line):
    data_lines = [csv_line(1), "4,1", "", csv_line(1), csv_line(2) + ",x,y", "4,1"]
    write_csv(tmp_path / "a.csv", *[" " * 50] * 5, HEADER, *data_lines)
    write_csv(tmp_path / "b.csv", f'{HEADER},5" SIZE', *data_lines)
    write_csv(tmp_path / "c.csv", HEADER)
    write_csv(tmp_path / "d.csv", "", " ")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        result = read_csv_folder(spark, str(tmp_path), multi_line)
    assert collect_tuples(
        result.files, "file_name", "records", "malformed_records", "short_records"
    ) == [
        ("a.csv", 5, 1, 2),
        ("b.csv", 5, 1, 4),
        ("c.csv", 0, 0, 0),
        ("d.csv", 0, None, None),
    ]
    lines_scan = result.records._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert set(lines_scan.relation().inputFiles()).isdisjoint(result.files.inputFiles())


def test_reads_single_gzip_file_with_very_long_field(spark, tmp_path):
    long_name = 'x",' * 100_000
    line = csv_line(1, customername='"' + long_name.replace('"', '""') + '"')
    path = tmp_path / "one+ two.csv.gz"
    path.write_bytes(gzip.compress(f"{HEADER}\n{line}".encode()))
    records_df = read_csv_folder(spark, str(path)).records
    assert collect_tuples(records_df, "file_name", "customername") == [
        (path.name, long_name)
    ]


def test_restored_part_files_are_read_as_one_file(spark, tmp_path):
    archive_rows = make_archive_rows(
        "big: 1.csv", *[""] * 60, HEADER, *map(csv_line, range(200))
    )
    with settings(spark, LARGE_DATA_CONF):
        restore_csv_files(
            make_table_df(spark, "csv_lines", reversed(archive_rows)),
            str(tmp_path / "csv"),
        )
    parts = sorted(tmp_path.glob("csv/*/part-*"))
    assert len(parts) > 4
    restored = b"".join(part.read_bytes() for part in parts)
    assert restored == b"".join(row["line_bytes"] + b"\n" for row in archive_rows)
    records_df = read_csv_folder(spark, str(tmp_path / "csv")).records
    assert collect_tuples(records_df, "file_name", "line_no", "ordernumber") == [
        ("big: 1.csv", 62 + n, str(n)) for n in range(200)
    ]


def test_bom_handling_matches_between_folders_and_archives(spark, tmp_path):
    bom = "\xef\xbb\xbf"
    files = {
        "first": [bom + HEADER, csv_line(1)],
        "harmless": [f"{bom}NOTE,{HEADER}\r", f"x,{csv_line(1)}\r", ""],
        "alone": [bom, HEADER, csv_line(1), ""],
        "later": [HEADER, bom + csv_line(1)],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode("latin-1"))
    archive_rows = [
        row for name, lines in files.items() for row in make_archive_rows(name, *lines)
    ]
    report_df = read_csv_folder(spark, str(tmp_path)).files.drop("reason")
    assert collect_tuples(report_df) == collect_tuples(
        check_files(make_table_df(spark, "csv_lines", archive_rows))
    )
    assert collect_tuples(report_df.filter("loadable"), "file_name") == [
        ("harmless",),
        ("later",),
    ]


def test_multi_line_mode_parses_quoted_line_breaks(spark, tmp_path):
    rng = Random(5)
    buffer = io.StringIO()
    expected = []
    stray_quote_line = csv_line(1, country='5" wide')
    buffer.write(f"{HEADER}\n{stray_quote_line}\n")
    for _ in range(300):
        row = [
            "x" + "".join(rng.choices('\n\n",é \r', k=rng.randint(0, 3)))
            for _ in FIELDS
        ]
        expected.append((buffer.getvalue().count("\n") + 1, *row))
        csv.writer(buffer).writerow(row)
    (tmp_path / "a.csv").write_bytes(buffer.getvalue().encode("latin-1"))
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "700", **LARGE_DATA_CONF}
    ):
        result = read_csv_folder(spark, str(tmp_path), multi_line=True)
    assert collect_tuples(result.records, "line_no", *FIELDS) == expected
    assert collect_tuples(result.malformed, "line_no") == [(2,)]


def test_record_can_span_splits_and_unclosed_quote_rejects_only_one_line(
    spark, tmp_path
):
    long_name = "\r\n".join(["word", "", 'a ""b"",'] * 100)
    multi_line_record = csv_line(1, customername=f'"{long_name}"')
    trailing_lines = [csv_line(number) for number in range(3, 20)]
    write_csv(
        tmp_path / "a.csv",
        HEADER,
        multi_line_record,
        csv_line(2, country='"Vel'),
        *trailing_lines,
    )
    write_csv(tmp_path / "b.csv", HEADER, csv_line(20, country='"Vel\ndoria"'))
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "200", **LARGE_DATA_CONF}
    ):
        result = read_csv_folder(spark, str(tmp_path), multi_line=True)
    assert collect_tuples(
        result.records, "row_id", "ordernumber", "customername", "country"
    ) == [
        (2, "1", long_name.replace('""', '"'), "Veldoria"),
        *((300 + number, str(number), "Acme", "Veldoria") for number in range(3, 20)),
        (321, "20", "Acme", "Vel\ndoria"),
    ]
    assert collect_tuples(result.malformed, "line_no", "reason") == [
        (302, "unbalanced_quotes")
    ]


def test_empty_folder_returns_no_records(spark, tmp_path):
    assert collect_tuples(read_csv_folder(spark, str(tmp_path)).records, *FIELDS) == []


def test_missing_path_error_includes_path(spark, tmp_path):
    with pytest.raises(CsvReadError, match="no CSV file or folder at .*nowhere"):
        read_csv_folder(spark, str(tmp_path / "nowhere"))


def test_corrupt_file_raises_even_with_ignore_corrupt_files(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(b"not compressed at all")
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        with pytest.raises(CsvReadError, match="can't be read"):
            read_csv_folder(spark, str(tmp_path))
