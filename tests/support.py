"""Test data builders and result comparison helpers. All rows are synthetic."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.schema import FIELDS
from orderloom.sql import load_sql


def _order_line_fields(integer_type, amount_type):
    string_fields = [
        (name, pa.string()) for name in ("product_line", "customer_name", "country")
    ]
    return [
        ("order_number", pa.int64()),
        ("order_line_number", integer_type),
        ("order_date", pa.date32()),
        ("status", pa.string()),
        ("product_code", pa.string()),
        *string_fields,
        ("quantity", integer_type),
        ("unit_price", amount_type),
        ("total_amount", amount_type),
        ("deal_size", pa.string()),
    ]


_TIMESTAMP_TYPE = pa.timestamp("us")
SCHEMAS = {
    "raw_sales": pa.schema(
        [
            ("id", pa.int64()),
            *_order_line_fields(pa.int32(), pa.decimal128(10, 2)),
            ("created_at", _TIMESTAMP_TYPE),
        ]
    ),
    "staged_sales": pa.schema(
        [
            ("stage_id", pa.int64()),
            ("batch_id", pa.int64()),
            ("staged_at", _TIMESTAMP_TYPE),
            *_order_line_fields(pa.int64(), pa.decimal128(18, 4)),
        ]
    ),
    "extract_rows": pa.schema(
        [
            ("row_id", pa.int64()),
            ("file_name", pa.string()),
            ("received_at", _TIMESTAMP_TYPE),
            *((name, pa.string()) for name in (*FIELDS, "remarks")),
        ]
    ),
    "csv_lines": pa.schema(
        [
            ("file_name", pa.string()),
            ("line_no", pa.int64()),
            ("line_bytes", pa.binary()),
        ]
    ),
}
# Make small inputs exercise the large-data code paths: multiple partitions and shuffle joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
HEADER = ",".join(field.upper() for field in FIELDS)


def _make_order_line(number, changes):
    line = {
        "order_number": number,
        "order_line_number": 1,
        "order_date": date(2023, 3, 15),
        "status": "Open",
        "product_code": "P1",
        "product_line": "Lighting",
        "customer_name": "Acme",
        "country": "Veldoria",
        "quantity": 2,
        "unit_price": "5",
        "total_amount": "10",
        "deal_size": "Small",
    } | changes
    for name in ("unit_price", "total_amount"):
        line[name] = None if line[name] is None else Decimal(str(line[name]))
    if isinstance(line["order_date"], str):
        line["order_date"] = date.fromisoformat(line["order_date"])
    return line


def sale(number, **changes):
    """Build a ``raw_sales`` row with ``number`` as its id and default order number."""
    return {"id": number, "created_at": datetime(2023, 3, 16, 2)} | _make_order_line(
        number, changes
    )


def staged(number, **changes):
    """Build a valid staged row with ``number`` as its stage id and default order number."""
    metadata = {
        "stage_id": number,
        "batch_id": 1,
        "staged_at": datetime(2024, 7, 1, 12),
    }
    return metadata | _make_order_line(number, changes)


def record(number, **changes):
    """Build a raw extract record that cleans to the same order line as ``sale(number)``."""
    raw_values = [
        str(number),
        "1",
        "3/15/2023 0:00",
        "Open",
        "P1",
        "Lighting",
        "Acme",
        "Veldoria",
    ]
    metadata = {
        "row_id": number,
        "file_name": "a.csv",
        "received_at": datetime(2024, 7, 1, 12),
    }
    return (
        metadata
        | dict(zip(FIELDS, [*raw_values, "2", "5.00", "10.00", "Small"]))
        | changes
    )


def csv_line(number, **changes):
    """Format ``record(number)`` as a CSV line in ``HEADER`` column order."""
    return ",".join(record(number, **changes)[field] for field in FIELDS)


def write_csv(path, *lines):
    """Write lines to a Latin-1 file."""
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode("latin-1"))


def make_archive_rows(file_name, *lines):
    """Build the archive rows for one file from Latin-1 strings or bytes."""
    encoded = (
        line if isinstance(line, bytes) else line.encode("latin-1") for line in lines
    )
    return [
        {"file_name": file_name, "line_no": 10 * index, "line_bytes": line}
        for index, line in enumerate(encoded)
    ]


def make_table_df(spark, table, rows):
    """Create a DataFrame from ``rows`` using the schema of one of the four input tables."""
    schema = from_arrow_schema(SCHEMAS[table], prefer_timestamp_ntz=True)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), SCHEMAS[table]), schema
    )


def write_data_dir(data_dir, **tables):
    """Write each input table to ``data_dir`` as Parquet; omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(list(tables.get(name, [])), schema)
        pq.write_table(arrow_table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def query_sql(data_dir, query_name):
    """Run the named SQL query in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(load_sql(query_name)).to_arrow_table()


def query_rows(data_dir, query_name):
    """Return the ``query_sql`` result as tuples, sorted the same way as ``collect_tuples``."""
    return _sorted_rows(_rows(query_sql(data_dir, query_name)))


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return _sorted_rows([tuple(row) for row in selected_df.collect()])


def evaluate_column_function(spark, column_fn, values, value_type="string"):
    """Apply a column function to each value and return the results in input order."""
    column = pa.array(values, pa.string())
    df = spark.createDataFrame(pa.table({"n": range(len(values)), "value": column}))
    # The shuffle stops the optimiser from evaluating the expression itself and bypassing codegen.
    result_df = df.repartition(1).select("n", column_fn(df.value.cast(value_type)))
    return [result for _, result in sorted(result_df.collect(), key=lambda row: row.n)]


def make_df_from_columns(spark, **columns):
    """Create a DataFrame from one list of values per column."""
    return spark.createDataFrame(
        pa.table({name: list(v) for name, v in columns.items()})
    )


def assert_matches_sql(result_df, data_dir, query_name, ordered=False):
    """Assert that a DataFrame's columns, types and rows match the named SQL query's result."""
    assert_same_table(result_df.toArrow(), query_sql(data_dir, query_name), ordered)


def assert_same_table(actual, expected, ordered=False):
    """Assert that two Arrow tables are equal, with a tolerance of 1e-9 for doubles only."""
    assert actual.column_names == expected.column_names
    assert _type_names(actual) == _type_names(expected)
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    if not ordered:
        actual_rows = _sorted_rows(actual_rows)
        expected_rows = _sorted_rows(expected_rows)
    if len(actual_rows) == len(expected_rows) and all(
        map(_rows_match, actual_rows, expected_rows)
    ):
        return
    unexpected = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    raise AssertionError(
        f"{len(actual_rows)} rows for {len(expected_rows)}; "
        f"unexpected: {list(unexpected)[:3]}; missing: {list(missing)[:3]}"
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _type_names(table):
    return [
        "list" if pa.types.is_list(dtype) else str(dtype)
        for dtype in table.schema.types
    ]


def _rows(table):
    columns = (column.to_pylist() for column in table.columns)
    return [
        tuple(tuple(v) if isinstance(v, list) else v for v in row)
        for row in zip(*columns)
    ]


def _sorted_rows(rows):
    return sorted(
        rows, key=lambda row: [(v is None, v) for v in row if not isinstance(v, float)]
    )


def _rows_match(got, wanted):
    return got == wanted or all(map(_values_match, got, wanted))


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
