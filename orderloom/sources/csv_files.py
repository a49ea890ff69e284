"""Read Latin-1 CSV files whose headers differ from file to file.

Spark's CSV source applies one column order to all files and can't distinguish a short record from
one with empty fields. The files are therefore read as splittable text, in three steps:

1. Parse each file's header to get its layout: the indexes of the required columns.
2. Join each line to its file's layout and split it into fields.
3. Assign line numbers from the line count of each file split, and drop headers and blank lines.

No task needs a whole file. Lines are sorted, within their splits, only in multiline mode.

A very large file can be delivered as part files in a subfolder ``file_name=<escaped name>``. The
parts are read as one file with a single leading header, ordered by name length and then by name.
"""

import codecs
from collections.abc import Callable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.text import replace_missing
from orderloom.operators.joins import broadcast_if_small, union_all
from orderloom.operators.running import with_running_totals
from orderloom.operators.skew import spread_if_few
from orderloom.schema import FIELDS
from orderloom.session import Materializer, built_once, materialize, run_concurrently
from orderloom.sources import filesystem
from orderloom.sources.csv_wrapping import (
    QUOTED_CONTENT_PATTERN,
    merge_multiline_records,
)

HEADER_NAMES = [field.upper() for field in FIELDS]

# No schema inference: lines are read as strings, and fields stay strings until cleaning validates
# them.
_LINE_SCHEMA = "value string"
_COMPRESSED_FILE_PATTERN = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
_PARTITION_FOLDER_PATTERN = "^file_name=([^/]*?)~?/"
_SPLIT_KEY = ["file_name", "part_no", "split"]
_IS_NON_BLANK = r"ltrim(raw) NOT IN ('', '\r')"
_COMMA_AND_FIELD_PATTERN = rf',((?:"{QUOTED_CONTENT_PATTERN})?+[^,]*)'
# Conditions for the counts in the file report, which cover only the lines after the header.
_LINE_COUNT_CONDITIONS = {
    "records": "is_filled",
    "malformed": "is_filled AND reason IS NOT NULL",
    "short": "is_filled AND is_short",
}


class CsvReadError(OSError):
    """The CSV input is missing or can't be read."""


class CsvDelivery(NamedTuple):
    """The result of reading a folder of CSV files.

    ``records``: well-formed records, with ``row_id`` (ordered by file and line), ``file_name``,
    ``line_no`` and the data fields.
    ``malformed``: lines with an odd number of quotes or more fields than their header.
    ``files``: one row per file, as described in ``check_files``, plus a ``reason`` if it was
    skipped: ``missing_columns``, ``empty_file`` or ``hidden_name`` (Spark skips ``_*`` and ``.*``).
    """

    records: DataFrame
    malformed: DataFrame
    files: DataFrame


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    multi_line: bool = False,
    transform: Callable[
        [DataFrame, list[str]], DataFrame
    ] = lambda df, metadata_cols: df,
    materializer: Materializer = materialize,
) -> CsvDelivery:
    """Read a CSV file or all files under a folder. Files missing a required column are skipped.

    With ``multi_line``, quoted fields in a record may contain line breaks, which are preserved.
    This costs a shuffle and an extra copy of the lines. After an unclosed quote, each line is
    treated as a separate record.

    The parsed lines are materialized once, by ``materializer``. Before that,
    ``transform(df, metadata_cols)`` may map the twelve data fields to other columns, row by row,
    as long as it preserves ``metadata_cols``.
    """
    if not filesystem.exists(spark, folder):
        raise CsvReadError(f"there is no CSV file or folder at {folder}")
    try:
        lines_df, path = _read_raw_lines(spark, folder), _relative_path(spark, folder)
        layouts_df = materializer(
            _parse_header_layouts(lines_df, _file_name(path), _is_bom_stripped())
        )
        if multi_line:
            lines_df = merge_multiline_records(lines_df, layouts_df, materializer)
        lines_df, part_count = _with_layouts(lines_df, layouts_df)
        parsed_df = _parse_lines(lines_df)
        metadata_cols = [name for name in parsed_df.columns if name not in FIELDS]
        parsed_df, file_offsets_df, unread_reports = run_concurrently(
            spark,
            lambda: materializer(transform(parsed_df, metadata_cols)),
            lambda: materializer(_compute_file_offsets(layouts_df)),
            lambda: _report_unread_files(spark, folder, path, layouts_df, part_count),
        )
    except (Py4JJavaError, PySparkException) as error:
        raise CsvReadError(
            f"the CSV files at {folder} can't be read: {error}"
        ) from error
    splits_df = materializer(_summarize_splits(parsed_df, file_offsets_df))
    records_df = _number_lines(parsed_df, splits_df).filter(
        "is_filled AND line_no > header_line_no"
    )
    record_cols = [
        "row_id",
        "file_name",
        "line_no",
        *parsed_df.drop(*metadata_cols).columns,
    ]
    reason = F.when(~F.col("loadable"), "missing_columns")
    report_df = _build_file_report(layouts_df, _aggregate_file_counts(splits_df))
    return CsvDelivery(
        records=records_df.filter("loadable AND reason IS NULL").select(record_cols),
        malformed=records_df.filter("reason IS NOT NULL").select(
            "file_name", "line_no", "line", "reason"
        ),
        files=union_all(report_df.withColumn("reason", reason), *unread_reports),
    )


def check_files(archive_df: DataFrame) -> DataFrame:
    """Report whether each archived file is loadable, its missing columns and its record counts.

    ``records`` counts the non-blank lines after the header. ``malformed_records`` and
    ``short_records`` (fewer fields than the header) are null for a file that can't be loaded.
    """
    lines_df = archive_df.selectExpr(
        "file_name AS part",
        "0 AS split",
        "line_no AS place",
        "string(line_bytes) AS raw",
    )
    layouts_df = materialize(
        _parse_header_layouts(lines_df, F.col("part"), lost_mark=F.lit(False))
    )
    lines_df, _ = _with_layouts(lines_df, layouts_df)
    records_df = _parse_lines(
        lines_df.filter(f"{_IS_NON_BLANK} AND place > header_place")
    )
    return _build_file_report(
        layouts_df, records_df.groupBy("file_name").agg(*_line_counts())
    )


def escape_file_name(file_name: Column) -> Column:
    """Escape a file name for use as a partition value: URL-encode it and replace ``%`` with ``~``.

    Spark would otherwise escape each ``%`` again. An empty name, which Spark would treat as null,
    becomes ``~``.
    """
    encoded = F.replace(F.url_encode(file_name), F.lit("*"), F.lit("%2A"))
    return F.when(file_name == "", "~").otherwise(F.translate(encoded, "%", "~"))


def _read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``raw`` line with its physical file (``part``), ``split`` and position (``place``).

    Positions are consecutive within a split. Two scans may split the files differently, e.g. if an
    executor is lost in between, so positions are never compared across scans.
    """
    text_df = (
        spark.read.schema(_LINE_SCHEMA)
        .options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
        .text(folder, lineSep="\n", recursiveFileLookup=True)
    )
    return text_df.selectExpr(
        "_metadata.file_path AS part",
        "_metadata.file_size AS part_size",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS raw",
    )


def _relative_path(spark: SparkSession, folder: str) -> Column:
    """Convert the ``part`` URI to a path relative to ``folder``."""
    root_uri = filesystem.to_uri(spark, folder)
    if filesystem.is_file(spark, folder):
        root_uri = root_uri.rpartition("/")[0]
    return F.url_decode(
        F.regexp_replace(F.substr("part", F.lit(len(root_uri) + 2)), r"\+", "%2B")
    )


def _file_name(path: Column) -> Column:
    escaped = F.regexp_extract(path, _PARTITION_FOLDER_PATTERN, 1)
    unescaped = F.url_decode(F.translate(escaped, "~", "%"))
    return F.when(path.rlike(_PARTITION_FOLDER_PATTERN), unescaped).otherwise(path)


@built_once
def _is_bom_stripped() -> Column:
    """Return an aggregate that detects whether Spark stripped a part file's byte order mark (BOM).

    A stripped BOM leaves the lines three bytes short. In Latin-1, those bytes belong to the header.
    The check relies on the file size, so it can't detect a BOM in a compressed file.
    """
    missing_bytes = F.max("part_size") - F.sum(F.octet_length("raw") + 1)
    return missing_bytes.between(2, 3) & ~F.col("part").rlike(_COMPRESSED_FILE_PATTERN)


def _report_unread_files(
    spark: SparkSession,
    folder: str,
    path: Column,
    layouts_df: DataFrame,
    part_count: int,
) -> list[DataFrame]:
    """Report the files that produced no lines. Return an empty list if there are none."""
    if filesystem.get_disk_usage(spark, folder)[0] == part_count:
        return []
    files_df = spark.createDataFrame(
        filesystem.iter_files(spark, folder), "part string, size long"
    )
    report_df = files_df.join(layouts_df, "part", "left_anti").select(
        path.alias("file_name"),
        F.lit(False).alias("loadable"),
        F.expr("IF(size = 0, 'empty_file', 'hidden_name') AS reason"),
    )
    return [report_df]


def _parse_header_layouts(
    lines_df: DataFrame, file_name: Column, lost_mark: Column
) -> DataFrame:
    """Return the header ``width`` and required column indexes (``columns``) for each part file.

    ``lost_mark`` indicates whether the reader stripped a BOM, which is restored before parsing.
    """
    line = F.struct("split", "place", "raw")
    raw_with_bom = F.concat(F.lit(codecs.BOM_UTF8).cast("string"), F.min(line)["raw"])
    first_non_blank = F.when(
        lost_mark, F.min(line).withField("raw", raw_with_bom)
    ).otherwise(F.min(F.when(F.expr(_IS_NON_BLANK), line)))
    file_window = Window.partitionBy("file_name").orderBy(F.length("part"), "part")
    unbounded_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    header_names, column_indexes, missing_columns = _header_expressions()
    return (
        lines_df.groupBy("part")
        .agg(
            first_non_blank.alias("first_filled"),
            F.count("*").alias("part_lines"),
            lost_mark.alias("lost_mark"),
        )
        .withColumn("file_name", file_name)
        .withColumns(
            {
                "part_no": F.row_number().over(file_window),
                "header": F.first("first_filled", ignorenulls=True).over(
                    unbounded_window
                ),
            }
        )
        .withColumn("names", header_names)
        .select(
            "part",
            "part_no",
            "part_lines",
            "lost_mark",
            "file_name",
            F.col("header.place").alias("header_place"),
            F.size("names").alias("width"),
            column_indexes.alias("columns"),
            missing_columns.alias("missing_columns"),
        )
        .withColumn("loadable", F.col("missing_columns") == "")
    )


@built_once
def _header_expressions() -> tuple[Column, Column, Column]:
    header_names = F.transform(
        _split_fields(_decode_line(F.coalesce("header.raw", F.lit("")))), _unquote
    )
    required_names = F.lit(HEADER_NAMES)
    column_indexes = F.transform(
        required_names, lambda name: F.array_position("names", name).cast("int") - 1
    )
    return (
        header_names,
        column_indexes,
        F.array_join(F.array_except(required_names, "names"), ","),
    )


def _with_layouts(lines_df: DataFrame, layouts_df: DataFrame) -> tuple[DataFrame, int]:
    """Join each line to its part file's layout. Return the result and the number of part files."""
    part_count, line_count = layouts_df.agg(
        F.count("*"), F.zeroifnull(F.sum("part_lines"))
    ).first()
    lines_df = spread_if_few(lines_df, line_count, "part", F.shiftright("place", 8))
    return lines_df.join(broadcast_if_small(layouts_df, part_count), "part"), part_count


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    """Extract each line's required fields, plus its text and a ``reason`` if it is malformed.

    All of these are null for a file that can't be loaded.
    """
    line, fields, parsed_cols = _parsing_expressions()
    return (
        lines_df.withColumn("line", line)
        .withColumn("fields", fields)
        .withColumns(parsed_cols)
        .selectExpr(
            "file_name",
            "part_no",
            "split",
            "place",
            "loadable",
            f"{_IS_NON_BLANK} AS is_filled",
            "reason IS NULL AND array_size(fields) < width AS is_short",
            "IF(reason IS NOT NULL, line, NULL) AS line",
            "reason",
            *FIELDS,
        )
    )


@built_once
def _parsing_expressions() -> tuple[Column, Column, dict[str, Column]]:
    line = F.col("line")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    reason = F.when(
        line.contains('"') & (quote_count % 2 == 1), "unbalanced_quotes"
    ).when(F.array_size("fields") > F.col("width"), "too_many_fields")
    required_fields = {
        field: replace_missing(_unquote(F.get("fields", F.col("columns")[index])), None)
        for index, field in enumerate(FIELDS)
    }
    decoded_line = F.when(F.col("loadable"), _decode_line(F.col("raw")))
    return decoded_line, _split_fields(line), {"reason": reason, **required_fields}


def _compute_file_offsets(layouts_df: DataFrame) -> DataFrame:
    """Return each file's line offset in name order (``lines_before``) and its stripped-BOM flag."""
    line_counts_df = layouts_df.groupBy("file_name").agg(
        F.sum("part_lines").alias("lines"),
        F.min_by("lost_mark", "part_no").alias("lost_mark"),
    )
    running_totals_df = with_running_totals(
        line_counts_df, ["file_name"], {"lines_through": "lines"}
    )
    return running_totals_df.selectExpr(
        "file_name", "lost_mark", "lines_through - lines AS lines_before"
    )


def _summarize_splits(parsed_df: DataFrame, file_offsets_df: DataFrame) -> DataFrame:
    """Compute each split's line number offsets and line counts by category in a single pass.

    Each window partition holds only one row per split of a single file.
    """
    file_window = Window.partitionBy("file_name")
    preceding_window = file_window.orderBy(*_SPLIT_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    line_offset = (
        F.zeroifnull(F.sum("lines").over(preceding_window)) + 1 - F.col("first_place")
    )
    first_line_no = F.expr("IF(lost_mark, 1, records_from + line_shift)")
    first_position_exprs = (
        f"min(IF({condition}, place, NULL)) AS {name}_from"
        for name, condition in _LINE_COUNT_CONDITIONS.items()
    )
    return (
        parsed_df.groupBy(*_SPLIT_KEY)
        .agg(
            (F.max("place") - F.min("place") + 1).alias("lines"),
            F.min("place").alias("first_place"),
            *map(F.expr, first_position_exprs),
            *_line_counts(),
        )
        .withColumn("line_shift", line_offset)
        .join(file_offsets_df, "file_name")
        .withColumn("header_line_no", F.min(first_line_no).over(file_window))
    )


def _number_lines(parsed_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Add a global ``row_id``, a per-file ``line_no`` and the file's ``header_line_no``."""
    offsets_df = splits_df.select(
        *_SPLIT_KEY, "line_shift", "lines_before", "header_line_no"
    )
    return parsed_df.join(
        broadcast_if_small(offsets_df, offsets_df.count()), _SPLIT_KEY
    ).selectExpr(
        "*",
        "place + line_shift + lines_before AS row_id",
        "place + line_shift AS line_no",
    )


def _line_counts() -> list[Column]:
    return [
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in _LINE_COUNT_CONDITIONS.items()
    ]


def _aggregate_file_counts(splits_df: DataFrame) -> DataFrame:
    """Sum the split counts per file, excluding the header.

    The header can only be the first line in a category, so only first lines are checked.
    """
    total_exprs = (
        f"sum({name}) - count_if({name}_from + line_shift <= header_line_no) AS {name}"
        for name in _LINE_COUNT_CONDITIONS
    )
    return splits_df.groupBy("file_name").agg(*map(F.expr, total_exprs))


def _build_file_report(layouts_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    return (
        layouts_df.filter("part_no = 1")
        .join(counts_df, "file_name", "left")
        .selectExpr(
            "file_name",
            "loadable",
            "missing_columns",
            "zeroifnull(records) AS records",
            "IF(loadable, zeroifnull(malformed), NULL) AS malformed_records",
            "IF(loadable, zeroifnull(short), NULL) AS short_records",
        )
    )


def _decode_line(raw_line: Column) -> Column:
    """Decode a line as Latin-1, dropping a trailing carriage return."""
    line_bytes = raw_line.cast("binary")
    length = F.octet_length(raw_line) - raw_line.endswith("\r").cast("int")
    return F.decode(F.substring(line_bytes, 1, length), "ISO-8859-1")


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Only a leading quote starts a quoted field."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_COMMA_AND_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Unquoted fields are left unchanged."""
    quoted_content = F.regexp_extract(field, rf'\A"({QUOTED_CONTENT_PATTERN})', 1)
    trailing_text = F.regexp_replace(field, rf'\A"{QUOTED_CONTENT_PATTERN}"?', "")
    unquoted = F.concat(
        F.replace(quoted_content, F.lit('""'), F.lit('"')), trailing_text
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
