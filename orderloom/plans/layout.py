"""Create the sales table and partition it by month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import sales_month
from orderloom.sources.sales_table import SalesTable, create_scratch_copy


def partition_by_month(table: SalesTable, sort_by: Sequence[str] = ()) -> DataFrame:
    """Partition the table by order month and return statistics for each partition written."""
    with table.change() as change:
        change.store_by_month(sort_by)
    return (
        table.read()
        .groupBy(sales_month())
        .agg(
            F.count("*").alias("row_count"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.sum("total_amount").alias("total_revenue"),
        )
    )


def run_create_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a populated copy of the table with an empty one and describe its schema."""
    populated_table = create_scratch_copy(spark, data_dir)
    return SalesTable.create(spark, populated_table.store.location).describe()


def run_describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the table's declared schema, with the actual null count for each column."""
    table = create_scratch_copy(spark, data_dir)
    sales = table.read()
    null_counts_wide = sales.agg(
        *(F.count_if(F.isnull(name)).alias(name) for name in sales.columns)
    )
    null_counts = null_counts_wide.unpivot(
        [], sales.columns, "column_name", "null_rows"
    )
    declared_schema = table.describe()
    return (
        declared_schema.join(null_counts, "column_name")
        .select(*declared_schema.columns, "null_rows")
        .orderBy("ordinal_position")
    )


def run_partition_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition a copy of the table by order month and return statistics for each partition."""
    return partition_by_month(create_scratch_copy(spark, data_dir))
