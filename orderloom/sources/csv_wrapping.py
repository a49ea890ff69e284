"""Merge multiline CSV records without reading a whole file in a single task.

Whether a line starts inside quotes depends on all preceding lines. However, any sequence of lines
is a state transition described by two flags: whether it ends inside quotes when starting outside
(``opens``) and when starting inside (``stays``). Each file split is therefore scanned independently
for both start states, and only one row per split is needed to resolve the actual state.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.operators.joins import broadcast_if_small
from orderloom.session import Materializer

QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'

_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{QUOTED_CONTENT_PATTERN}\z'
)
_SPLIT_KEY = ["part", "split"]


def merge_multiline_records(
    lines_df: DataFrame, parts_df: DataFrame, materializer: Materializer
) -> DataFrame:
    """Merge each line that starts inside quotes into the first line of its record.

    ``lines_df`` and the result have ``part``, ``split``, a unique position (``place``) and the
    ``raw`` text. ``parts_df`` maps each part file to its ``file_name`` and ``part_no``.

    A continuation line at either end of a split is replaced with a blank placeholder to preserve
    line numbering. A record with an unclosed quote is not merged, so it doesn't consume the rest
    of the file.
    """
    lines_df = materializer(_scan_both_quote_states(lines_df))
    splits_df = materializer(_resolve_split_start_states(lines_df, parts_df))
    position = F.col("place")
    record_start = F.col("head")
    is_multiline = (record_start != position) | F.expr(
        "IF(begins_inside, stays, opens)"
    )
    lines_df = (
        lines_df.join(broadcast_if_small(splits_df, splits_df.count()), _SPLIT_KEY)
        .withColumn("head", F.coalesce(_record_start(), "earlier_head"))
        .withColumn(
            "wrapped", is_multiline & ~record_start.eqNullSafe(F.col("unclosed_head"))
        )
    )
    unmerged_df = lines_df.filter(
        "NOT wrapped OR (head != place AND place IN (first_place, last_place))"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split_no", "place", "raw")))
    merged_df = (
        lines_df.filter("wrapped")
        .groupBy("head")
        .agg(
            F.min_by(F.struct(*_SPLIT_KEY), "split_no").alias("start"),
            sorted_lines.alias("pieces"),
        )
        .select(
            "start.*",
            record_start.alias("place"),
            F.array_join("pieces.raw", "\n").alias("raw"),
        )
    )
    return merged_df.unionByName(
        unmerged_df.selectExpr(*_SPLIT_KEY, "place", "IF(wrapped, '', raw) AS raw")
    )


def _scan_both_quote_states(lines_df: DataFrame) -> DataFrame:
    """Compute each line's cumulative quote state and record start for both split start states.

    The record start (``head_if_*``) is the position of the record's first line, or null if that
    line is in an earlier split.
    """
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("place")
    raw_line = F.col("raw")
    has_quote = F.col("raw").contains('"')
    transitions_df = lines_df.select(
        *_SPLIT_KEY,
        "place",
        "raw",
        (has_quote & raw_line.rlike(_UNCLOSED_QUOTE_PATTERN)).alias("opens"),
        (
            ~has_quote | F.concat(F.lit('"'), raw_line).rlike(_UNCLOSED_QUOTE_PATTERN)
        ).alias("stays"),
    )

    def find_record_start(end_state_col: str, starts_in_quotes: bool) -> Column:
        is_continuation = F.lag(end_state_col, default=starts_in_quotes).over(
            split_window
        )
        return F.max(F.when(~is_continuation, F.col("place"))).over(split_window)

    return _accumulate_quote_state(transitions_df, split_window).withColumns(
        {
            "head_if_outside": find_record_start("opens", False),
            "head_if_inside": find_record_start("stays", True),
        }
    )


def _resolve_split_start_states(lines_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    """Determine whether each split starts inside quotes, and the last record start before it."""
    file_window = Window.partitionBy("file_name").orderBy("part_no", "split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    end_state_cols = ["opens", "stays", "head_if_outside", "head_if_inside"]
    splits_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
        *(F.max_by(name, "place").alias(name) for name in end_state_cols),
    )
    last_record_start = F.last(_record_start(), ignorenulls=True)
    unclosed_record_start = F.when(
        F.last("opens").over(unbounded_window), last_record_start.over(unbounded_window)
    )
    return (
        _accumulate_quote_state(
            splits_df.join(parts_df.select("part", "file_name", "part_no"), "part"),
            file_window,
        )
        .withColumn("begins_inside", F.lag("opens", default=False).over(file_window))
        .select(
            *_SPLIT_KEY,
            "first_place",
            "last_place",
            "begins_inside",
            F.row_number().over(file_window).alias("split_no"),
            last_record_start.over(preceding_window).alias("earlier_head"),
            unclosed_record_start.alias("unclosed_head"),
        )
    )


def _accumulate_quote_state(
    transitions_df: DataFrame, running_window: WindowSpec
) -> DataFrame:
    """Replace each row's state transition with the cumulative transition through that row.

    A row either sets the quote state to a fixed value, preserves it or toggles it. The current
    state is therefore the last fixed value, inverted once for each toggle since.
    """
    opens_quote = F.col("opens")
    stays_in_quotes = F.col("stays")
    toggle_count = F.col("flips")
    last_fixed_state = F.last(
        F.when(opens_quote == stays_in_quotes, opens_quote.cast("int") + toggle_count),
        ignorenulls=True,
    )
    return (
        transitions_df.withColumn(
            "flips", F.count_if(opens_quote & ~stays_in_quotes).over(running_window)
        )
        .withColumn("settled", last_fixed_state.over(running_window))
        .withColumns(
            {
                "opens": F.expr("(coalesce(settled, 0) + flips) % 2 = 1"),
                "stays": F.expr("(coalesce(settled, 1) + flips) % 2 = 1"),
            }
        )
        .drop("flips", "settled")
    )


def _record_start() -> Column:
    return F.expr("IF(begins_inside, head_if_inside, head_if_outside)")
