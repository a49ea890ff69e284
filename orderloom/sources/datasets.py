"""Read the four Parquet tables in a data folder: the sales table and three input feeds.

Jobs that read no feeds can also use the location of a sales table as their data folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.schema import SALES_TABLE, SALES_SCHEMA
from orderloom.sources.store import Store

# Defaults for the run_* jobs: the last day with complete sales data, and the model training
# cutoff, which leaves a six-month holdout period for evaluating predictions.
AS_OF = date(2024, 6, 30)
CUTOFF_DATE = date(2023, 12, 31)

STAGED_SCHEMA = """
    stage_id bigint, batch_id bigint, staged_at timestamp_ntz,
    order_number bigint, order_line_number bigint, order_date date, status string,
    product_code string, product_line string, customer_name string, country string,
    quantity bigint, unit_price decimal(18,4), total_amount decimal(18,4), deal_size string
"""
RECORD_SCHEMA = """
    row_id bigint, file_name string, received_at timestamp_ntz,
    ordernumber string, orderlinenumber string, orderdate string, status string,
    productcode string, productline string, customername string, country string,
    quantityordered string, priceeach string, sales string, dealsize string,
    channel string, warehouse string, shipmode string, payterms string, salesrep string,
    ponumber string, street string, city string, postcode string, contactdesk string,
    listprice string, promocode string, remarks string
"""
CSV_LINES_SCHEMA = "file_name string, line_no bigint, line_bytes binary"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table, which is a Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{table_name}.parquet"


def sales_paths(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the Parquet paths of the sales table."""
    snapshot = Store(spark, data_dir).snapshot()
    if SALES_TABLE in snapshot:
        return [snapshot.path(folder) for folder in snapshot.folders(SALES_TABLE)]
    return [table_path(data_dir, SALES_TABLE)]


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order lines from the sales table."""
    return spark.read.schema(SALES_SCHEMA).parquet(*sales_paths(spark, data_dir))


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read batches of typed, unvalidated rows staged for insertion; ``stage_id`` orders them."""
    return spark.read.schema(STAGED_SCHEMA).parquet(
        table_path(data_dir, "staged_sales")
    )


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw string records with ``row_id`` (input order), ``file_name`` and ``received_at``.

    The schema is inferred from the files: upstream sources add fields, and an explicit schema
    would fill a missing column with nulls when cleaning should fail instead.
    """
    return spark.read.parquet(table_path(data_dir, "extract_rows"))


def read_csv_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the byte-for-byte archive of delivered CSV files, one row per line."""
    return spark.read.schema(CSV_LINES_SCHEMA).parquet(
        table_path(data_dir, "csv_lines")
    )
