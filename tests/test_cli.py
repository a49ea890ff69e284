"""End-to-end CLI tests, from CSV ingestion to published reports."""

import csv

import pytest

from orderloom.cli import main
from orderloom.jobs import discover_jobs
from tests.support import (
    HEADER,
    csv_line,
    record,
    sale,
    staged,
    write_csv,
    write_data_dir,
)


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command and parses its printed rows into dicts of strings."""

    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        header, *rows = (
            [cell.strip() for cell in line[1:-1].split("|")] for line in lines
        )
        return [dict(zip(header, row)) for row in rows]

    return run_command


def test_csv_to_reports_end_to_end(run, tmp_path):
    table_dir = tmp_path / "table"
    reports_dir = tmp_path / "reports"
    write_csv(tmp_path / "sales.csv", HEADER, csv_line(1), csv_line(2, country="Côte"))
    assert run("check", tmp_path / "sales.csv")[0]["loadable"] == "true"
    assert run("preview", tmp_path / "sales.csv")[0]["final_rows"] == "2"
    assert len(run("create", table_dir, "--by-month")) == 14
    assert run("ingest", tmp_path / "sales.csv", table_dir)[0]["rows_inserted"] == "2"
    run("publish", table_dir, reports_dir)
    country_sales = run("show", reports_dir, "q4_sales_by_country")
    assert [row["revenue_percentage"] for row in country_sales] == ["50.00", "50.00"]
    matches = run("lookup", table_dir, "--start", "2023-03-15", "--country", "Côte")
    assert [row["order_number"] for row in matches] == ["2"]
    assert run("sql", table_dir, "SELECT sum(quantity) AS units FROM raw_sales") == [
        {"units": "4"}
    ]
    assert run("run", "cohort_retention", table_dir)[0]["cohort_size"] == "1"
    assert len(run("mart", table_dir, reports_dir, "orders")) == 2
    assert run("unused", table_dir) == []


def test_upsert_updates_existing_sales(run, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "data",
        raw_sales=[sale(1)],
        staged_sales=[staged(1, status="Returned")],
    )
    table_dir = tmp_path / "table"
    run("create", table_dir, "--from-parquet", f"{data_dir}/raw_sales.parquet")
    run(
        "load-staged", f"{data_dir}/staged_sales.parquet", table_dir, "--mode", "upsert"
    )
    assert [row["changed_columns"] for row in run("changes", table_dir)] == ["status"]
    assert run("partition", table_dir)[0]["row_count"] == "1"
    assert (
        run("refresh", table_dir, tmp_path / "reports")[0]["total_revenue"] == "10.00"
    )
    assert len(run("unused", table_dir)) == 1


def test_stream_ingests_inbox_files(spark, run, tmp_path):
    data_dir = write_data_dir(tmp_path / "data", extract_rows=[record(1), record(2)])
    spark.read.parquet(f"{data_dir}/extract_rows.parquet").write.parquet(
        str(tmp_path / "inbox")
    )
    run("create", tmp_path / "table")
    assert (
        run("stream", tmp_path / "inbox", tmp_path / "table")[0]["total_records"] == "2"
    )


def test_writes_job_result_as_csv(spark, tmp_path):
    customer_name = ' O"Hara, Sons '
    data_dir = write_data_dir(
        tmp_path / "data", raw_sales=[sale(1, customer_name=customer_name)]
    )
    output_dir = tmp_path / "out"
    assert (
        main(
            [
                "run",
                "top_customers",
                data_dir,
                "--output",
                str(output_dir),
                "--format",
                "csv",
            ]
        )
        == 0
    )
    (csv_path,) = output_dir.glob("*.csv")
    rows = csv.DictReader(csv_path.read_text().splitlines())
    assert [row["customer_name"] for row in rows] == [customer_name]


def test_missing_paths_exit_with_error_message(run, tmp_path, capsys):
    args = ["ingest", str(tmp_path / "nowhere"), str(tmp_path / "table")]
    assert main(args) == 1
    assert "there is no sales table at" in capsys.readouterr().err
    run("create", tmp_path / "table")
    assert main(args) == 1
    assert "there is no CSV file or folder at" in capsys.readouterr().err


def test_all_jobs_are_listed(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        discover_jobs()
    )


def test_builds_star_schema_and_drift_report(run, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "data",
        raw_sales=[sale(1)],
        extract_rows=[record(2, status="Returned")],
    )
    table_dir = tmp_path / "table"
    run("create", table_dir, "--from-parquet", f"{data_dir}/raw_sales.parquet")
    assert [row["date_key"] for row in run("star", table_dir, tmp_path / "star")] == [
        "20230315"
    ]
    drift = run("drift", f"{data_dir}/extract_rows.parquet", table_dir)
    assert [row["column_name"] for row in drift if row["distance"] != "0.0"] == [
        "status"
    ]


def test_date_options_accept_progressively_more_formats(run, tmp_path):
    date_strings = ["2/4/2003", "04-Feb-2003", "37656"]
    lines = (
        csv_line(number, orderdate=text) for number, text in enumerate(date_strings)
    )
    write_csv(tmp_path / "sales.csv", HEADER, *lines)
    options = [[], ["--lenient-dates"], ["--guess-dates"]]
    previews = [
        run("preview", tmp_path / "sales.csv", *option)[0] for option in options
    ]
    assert [preview["final_rows"] for preview in previews] == ["1", "2", "3"]
