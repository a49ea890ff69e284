"""Tests for the column catalog on tables that exceed the per-task value limit."""

from pyspark.sql import functions as F

from orderloom.plans import quality
from tests.support import assert_matches_sql, collect_tuples


def test_value_counts_stay_within_per_task_limit(spark, monkeypatch):
    original_value_counts = quality._value_counts
    partition_sizes = []

    def value_counts_spy(*args):
        counts_df = original_value_counts(*args)
        partition_sizes.extend(
            row[1]
            for row in counts_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return counts_df

    monkeypatch.setattr(quality, "VALUES_PER_TASK", 500)
    monkeypatch.setattr(quality, "_value_counts", value_counts_spy)
    df = spark.range(4000).selectExpr("id", "if(id % 2 = 0, 7, nullif(id, 1)) AS hot")
    assert collect_tuples(quality.column_catalog(df)) == [
        ("hot", 1, 1999, "3", "3999", "7", 2001, None),
        ("id", 0, 4000, "0", "3999", "0", 1, None),
    ]
    assert max(partition_sizes) <= 500


def test_partitioned_value_counts_are_exact_for_all_types(
    spark, data_dirs, monkeypatch
):
    monkeypatch.setattr(quality, "VALUES_PER_TASK", 500)
    monkeypatch.setattr(quality, "_diverse_columns", lambda df: list(range(1, 14)))
    catalog_df = quality.run_column_catalog(spark, data_dirs["odd"])
    assert_matches_sql(catalog_df, data_dirs["odd"], "column_catalog")
