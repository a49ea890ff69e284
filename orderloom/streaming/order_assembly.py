"""Sessionize incoming lines into deliveries: per-order sessions separated by an inactivity gap."""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.dedup import keep_last
from orderloom.operators.validation import filter_valid_rows
from orderloom.schema import BUSINESS_KEY
from orderloom.sources.datasets import read_staged
from orderloom.sources.store import Store, Transaction
from orderloom.streaming.runner import compact_small_folders, replay, start_job
from orderloom.streaming.state import LINE_BITS, with_line_state

REVISIONS = "delivery_revisions"

# Timestamps are stored in state as microseconds since this epoch.
_EPOCH = "TIMESTAMP_NTZ '0001-01-01'"
_TICK = "INTERVAL '0.000001' SECOND"
_LINE_RANGE_KEY = ["order_number", "line_range"]
_SPANS_SCHEMA = """
    order_number long, line_range long,
    spans array<struct<started: long, ended: long, open_until: long, rows: long, lines: array<int>>>
"""


def start_order_assembly(
    staged: DataFrame,
    output: Store,
    gap: timedelta = timedelta(minutes=30),
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that sessionizes orders into deliveries, split by inactivity beyond ``gap``.

    A late row uses ``staged_at`` as its event time and can merge two deliveries, so all of them stay
    in state, and each trigger writes a new revision of the affected orders. A ``session_window``
    would need a watermark to avoid reprocessing every session on each trigger.
    """
    gap_micros = gap // timedelta(microseconds=1)
    rows = filter_valid_rows(staged).dropna(subset="staged_at")
    event_time = f"(staged_at - {_EPOCH}) div {_TICK}"
    rows = rows.selectExpr(
        *BUSINESS_KEY,
        f"{event_time} AS started",
        f"{event_time} AS ended",
        "1L AS rows",
    )
    revised = with_line_state(
        rows,
        partial(_aggregate_time_slots, gap=gap_micros),
        partial(_update_sessions, gap=gap_micros),
        _SPANS_SCHEMA,
    )
    return start_job("order_assembly", revised, output.begin, _store_revisions, every)


def read_deliveries(output: Store) -> DataFrame:
    """Return the time span, row count and distinct line count of each delivery, open or closed.

    State is keyed by order and line number range, so very large orders don't inflate a single entry.
    Most orders have one range; for the rest, sessions are merged across ranges here.
    """
    order_window = Window.partitionBy("order_number").orderBy("started", "line_range")
    preceding_window = order_window.rowsBetween(Window.unboundedPreceding, -1)
    time_bounds = [F.min("started").alias("started"), F.max("ended").alias("ended")]
    distinct_line_count = F.size(F.array_distinct(F.flatten(F.collect_list("lines"))))
    return (
        _get_latest_revisions(output.read(REVISIONS))
        .select(*_LINE_RANGE_KEY, F.inline("spans"))
        .withColumn(
            "opens", F.col("started") > F.max("open_until").over(preceding_window)
        )
        .withColumn("delivery", F.count_if("opens").over(order_window))
        .groupBy(*_LINE_RANGE_KEY, "delivery")
        .agg(
            *time_bounds,
            F.sum("rows").alias("rows"),
            distinct_line_count.alias("lines"),
        )
        .groupBy("order_number", "delivery")
        .agg(
            *time_bounds,
            F.sum("rows").alias("total_rows"),
            F.sum("lines").alias("distinct_lines"),
        )
        .selectExpr(
            "order_number",
            *(
                f"{_EPOCH} + {bound} * {_TICK} AS {bound}_at"
                for bound in ("started", "ended")
            ),
            "total_rows",
            "distinct_lines",
        )
    )


def _aggregate_time_slots(rows: pd.DataFrame, gap: int) -> pd.DataFrame:
    """Pre-aggregate each line's rows into ``gap``-sized time slots, which can't span two sessions."""
    slots = rows.assign(slot=rows["started"] // max(gap, 1)).groupby(
        [*BUSINESS_KEY, "slot"]
    )
    return slots.agg({"started": "min", "ended": "max", "rows": "sum"}).reset_index(
        BUSINESS_KEY
    )


def _update_sessions(
    spans_of: dict, slots: Iterator[tuple], gap: int
) -> Iterator[tuple]:
    updated_orders = {}
    for order, line, started, ended, row_count in slots:
        spans_of.setdefault(order, []).append([started, ended, row_count, {line}])
        updated_orders[order] = line >> LINE_BITS
    for order, line_range in updated_orders.items():
        sessions = []
        for started, ended, row_count, lines in sorted(
            spans_of[order], key=lambda session: session[0]
        ):
            if sessions and started - (previous := sessions[-1])[1] <= gap:
                previous[1:3] = max(previous[1], ended), previous[2] + row_count
                previous[3].update(lines)
            else:
                sessions.append([started, ended, row_count, lines])
        spans_of[order] = sessions
        yield order, line_range, [
            (start, end, end + gap, row_count, list(lines))
            for start, end, row_count, lines in sessions
        ]


def _store_revisions(change: Transaction, revised: DataFrame) -> None:
    change.append(
        REVISIONS, revised.withColumn("revision", F.lit(change.version).cast("long"))
    )
    compact_small_folders(change, REVISIONS, prune=_get_latest_revisions)


def _get_latest_revisions(revisions: DataFrame) -> DataFrame:
    return keep_last(revisions, _LINE_RANGE_KEY, ["revision"])


def run_stream_order_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and sessionize the staged rows to show which orders arrive in multiple deliveries."""
    output = Store.scratch(spark)
    replay(
        read_staged(spark, data_dir),
        "stage_id",
        partial(start_order_assembly, output=output),
    )
    return read_deliveries(output)
