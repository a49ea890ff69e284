"""Restore archived CSV files to a folder so they can be reloaded."""

import codecs

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.session import create_scratch_folder
from orderloom.sources.csv_files import escape_file_name
from orderloom.sources.datasets import read_csv_archive


def restore_csv_files(archive_df: DataFrame, folder: str) -> None:
    """Write the archived lines, byte for byte, to a new folder readable by ``read_csv_folder``.

    Each file is written as part files so that multiple tasks can write a large one in parallel.
    """
    line = F.col("line_bytes")
    # Any line may end up first in a part file, where Spark's reader would strip a byte order mark
    # (BOM). Prepend a newline to preserve it.
    starts_with_bom = F.substring(line, 1, 3) == F.lit(codecs.BOM_UTF8)
    bom_safe_line = F.when(starts_with_bom, F.concat(F.lit(b"\n"), line)).otherwise(
        line
    )
    (
        archive_df.withColumn("file_name", escape_file_name(F.col("file_name")))
        .orderBy("file_name", "line_no")
        .select("file_name", bom_safe_line.cast("string").alias("value"))
        .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        .partitionBy("file_name")
        .text(folder)
    )


def restore_to_scratch(spark: SparkSession, data_dir: str) -> str:
    """Restore the CSV files archived in ``data_dir`` to a scratch folder and return its path."""
    folder = f"{create_scratch_folder(spark)}/csv"
    restore_csv_files(read_csv_archive(spark, data_dir), folder)
    return folder
