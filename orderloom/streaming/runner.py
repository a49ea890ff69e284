"""Streaming helpers: file source, exactly-once micro-batch commits, compaction and backfill."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import pairwise
from threading import Lock
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderloom.session import run_concurrently, create_scratch_folder
from orderloom.sources import filesystem
from orderloom.sources.store import Transaction

# Once a table or partition reaches this many folders, the smaller half are compacted.
MOST_FOLDERS = 32
# Small row groups let many tasks read an increment in parallel, even if only a few wrote it.
_ROW_GROUP_SIZE = 50_000

# Defaults applied at query start, unless already set on the session.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only the entries changed by each trigger instead of copying the store's files.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark rejects chained stateful operators because a watermark could drop rows between them.
    # These jobs have no watermark.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}
_QUERY_START_LOCK = Lock()

Change = TypeVar("Change", bound=Transaction)


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_bytes: int | None = 64 << 30,
) -> DataFrame:
    """Read the Parquet files under a folder as a stream, regardless of file age.

    A backlog is processed oldest file first, at about ``max_bytes`` per trigger.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(folder, recursiveFileLookup=True)


def start_job(
    name: str,
    stream_df: DataFrame,
    begin_transaction: Callable[[], Change],
    process_batch: Callable[[Change, DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that processes each micro-batch in its own transaction.

    The query triggers at the interval ``every``; without one, it stops after processing the
    available data. The store records the checkpoint location and last committed batch ID, so a
    batch replayed after a crash is skipped, and dropping the store restarts from the beginning.
    """
    progress_key = f"stream:{name}"
    setup_txn = begin_transaction()
    if progress_key not in setup_txn.properties:
        setup_txn.properties[progress_key] = {
            "checkpoint": f"_streams/{uuid.uuid4().hex}",
            "batch": -1,
        }
        setup_txn.commit()

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        txn = begin_transaction()
        if batch_id <= txn.properties[progress_key]["batch"]:
            # Stateful operators save their state only if their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        process_batch(txn, batch_df)
        txn.properties[progress_key]["batch"] = batch_id
        txn.commit()

    with _use_rocksdb_state_store(stream_df.sparkSession):
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option(
                "checkpointLocation",
                setup_txn.path(setup_txn.properties[progress_key]["checkpoint"]),
            )
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(commit_batch)
            .start()
        )


def select_folders_to_compact(txn: Transaction, folders: Sequence[str]) -> list[str]:
    """Return the smaller half of the folders once there are too many, limiting write amplification."""
    if len(folders) < MOST_FOLDERS:
        return []
    by_size = sorted(
        folders,
        key=lambda folder: filesystem.get_disk_usage(txn.spark, txn.path(folder))[1],
    )
    return by_size[: len(folders) - MOST_FOLDERS // 2 + 1]


def compact_small_folders(
    txn: Transaction,
    name: str,
    prune: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Compact a table to bound its folder count across appends; ``prune`` drops obsolete rows."""
    if small_folders := select_folders_to_compact(txn, txn.folders(name)):
        txn.append(name, prune(txn.read(name, small_folders)))
        txn.retire(name, small_folders)


def replay(
    rows: DataFrame,
    order_by: str,
    start: Callable[[DataFrame], StreamingQuery],
    num_increments: int = 3,
) -> None:
    """Backfill a streaming job from a table, in ascending ranges of the non-null ``order_by``.

    The job stops after each increment and resumes from its checkpoint for the next, as it does
    when a scheduler runs it.
    """
    spark = rows.sparkSession
    inbox = create_scratch_folder(spark)
    probabilities = [i / num_increments for i in range(1, num_increments)]
    boundaries = sorted(
        {
            int(quantile)
            for quantile in rows.approxQuantile(order_by, probabilities, 0.02)
        }
    )
    ranges = list(pairwise([None, *boundaries, None]))
    folders = [f"{inbox}/_increment-{i}" for i in range(len(ranges))]

    def write_increment(folder: str, low: int | None, high: int | None) -> None:
        increment_df = rows if low is None else rows.filter(F.col(order_by) > low)
        increment_df = (
            increment_df
            if high is None
            else increment_df.filter(F.col(order_by) <= high)
        )
        increment_df.write.option(
            "parquet.block.row.count.limit", _ROW_GROUP_SIZE
        ).parquet(folder)

    run_concurrently(
        spark,
        *(
            partial(write_increment, folder, *bounds)
            for folder, bounds in zip(folders, ranges)
        ),
    )
    for folder in folders:
        filesystem.unhide_folder(spark, folder)
        # Files within an increment are unordered, so they must all be read in a single trigger.
        start(read_inbox(spark, inbox, rows.schema, max_bytes=None)).awaitTermination()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
