"""Helpers for running NumPy and Arrow code on size-limited blocks inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.session import ship_library

# Target bytes of text per block. Derived arrays can use up to 100 times as much memory.
BLOCK_BYTES = 1 << 19
# Spark's default lets each Python worker hold several Arrow batches of 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "8m"

Batches = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and lower the Arrow batch size unless it is configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    ship_library(spark)


def split_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Batches:
    """Split batches into blocks whose ``text`` exceeds ``block_bytes`` by at most one row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        _, block_starts = np.unique(
            (np.cumsum(sizes) - sizes) // block_bytes, return_index=True
        )
        for start, end in zip(block_starts, [*block_starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_blocks(
    rows: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to the blocks of each partition. ``rows`` must have a ``text`` column."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: func(split_text_blocks(batches, block_bytes)), schema
    )


def apply_text_udf(
    func: Callable[..., pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
    **extra_columns: Column
) -> Column:
    """Apply ``func(texts, **extra_columns)`` to blocks of the ``text`` column as an Arrow UDF."""
    prepare_workers(SparkSession.active())

    @F.arrow_udf(result_type)
    def process_blocks(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in split_text_blocks(
            map(pa.RecordBatch.from_struct_array, arrays), block_bytes
        ):
            yield func(
                block["text"], **{name: block[name] for name in block.column_names[1:]}
            )

    inputs = {"text": F.col("text").cast("string"), **extra_columns}
    # Mark the UDF nondeterministic to prevent filter pushdown, which would evaluate it twice.
    return process_blocks.asNondeterministic()(
        F.struct(*(column.alias(name) for name, column in inputs.items()))
    )


def to_struct_array(**fields: object) -> pa.StructArray:
    """Build an Arrow struct array from arrays of equal length."""
    return pa.record_batch(fields).to_struct_array()


def to_list_array(values: object, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the bytes of each ``values[offsets[i]:offsets[i + 1]]``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
