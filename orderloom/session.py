"""Spark session setup, scratch storage, and concurrent execution of independent actions.

Scratch data is written to the shared directory set by ``spark.checkpoint.dir``, so it survives
executor loss. Only local sessions fall back to a temporary directory when that is unset.
"""

import io
import tempfile
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import lru_cache, wraps
from pathlib import Path
from threading import Lock
from typing import TypeVar
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from orderloom.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide hot keys.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # One load generates more than the default 100 classes, and streams reuse them on every trigger.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Above the default of 32 directories, Spark launches a job just to list them.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Recording the Python call site of each column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Built = TypeVar("Built")
Materializer = Callable[[DataFrame], DataFrame]

_SHIP_LOCK = Lock()
_CONTEXTS_WITH_LIBRARY: WeakSet[SparkContext] = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` under spark-submit."""
    builder = SparkSession.builder.appName("orderloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, for shuffles that AQE must not coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory that lasts until the application ends."""
    return filesystem.create_application_folder(spark, _get_scratch_root(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in scratch storage, truncating the lineage.

    Unlike a cache, the table survives executor loss. Unlike a checkpoint, it supports column
    pruning and gives Spark accurate size statistics for choosing broadcast joins.
    """
    return write_parquet(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete them on exit, so long-running streams don't leak files."""
    spark = rows.sparkSession
    with filesystem.temporary_folder(spark, _get_scratch_root(spark)) as folder:
        yield write_parquet(rows, f"{folder}/rows")


@contextmanager
def temporary_tables() -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(temporary_table(rows))


def write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. ``folder`` must not already exist."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(folder, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per SparkContext, so tasks can import it."""
    package_dir = Path(__file__).parent
    context = spark.sparkContext
    with _SHIP_LOCK:
        # A package imported from an archive has already been distributed by spark-submit.
        if context in _CONTEXTS_WITH_LIBRARY or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{create_scratch_folder(spark)}/{package_dir.name}-sources.zip"
        filesystem.write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(path)
        _CONTEXTS_WITH_LIBRARY.add(context)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def built_once(build: Callable[[], Built]) -> Callable[[], Built]:
    """Cache large JVM-backed column expressions for the lifetime of the SparkContext."""
    cached = lru_cache(maxsize=1)(lambda context: build())
    return wraps(build)(lambda: cached(SparkContext.getOrCreate()))


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()
