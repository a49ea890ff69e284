"""Duplicate detection over a very large number of mostly unique keys.

A corpus has hundreds of keys per document, nearly all of them unique. As Spark rows they would
cost far more than the text itself, so they are shuffled as binary blobs, per bucket and chunk.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from orderloom.llm.arrays import changes, mix64, counts_to_offsets, repeated
from orderloom.llm.tables import text_bytes
from orderloom.llm.tasks import Batches, to_binary_array, map_blocks
from orderloom.session import get_shuffle_partitions

# Number of entries a task serializes at once, and the approximate number per bucket.
_CHUNK_ENTRIES = 500_000
# Maximum entries of one key that a chunk sends to the key's bucket. Hotter keys are salted.
_MAX_COLOCATED_ENTRIES = 16
_SQL_TYPES = {np.dtype("i8"): "long", np.dtype("i4"): "int"}


def find_duplicate_entries(
    texts: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], np.ndarray],
    entry_dtype: np.dtype,
    entries_per_byte: float,
) -> DataFrame:
    """Return the entries whose 64-bit hash ``key`` occurs more than once across ``texts``.

    Only one entry per key and chunk goes to the key's bucket. The rest are known duplicates and are
    salted across all buckets, so a key that occurs in every document causes no skew.
    ``entries_per_byte`` is an estimate used only to choose the number of buckets.
    """

    def select_duplicates(bucket: pa.Table) -> pa.Table:
        entries, is_known_duplicate = _deserialize_entries(bucket, entry_dtype)
        is_duplicate = is_known_duplicate | repeated(entries["key"].copy())
        return pa.table(
            {name: entries[name][is_duplicate] for name in entry_dtype.names}
        )

    buckets = _group_by_bucket(texts, extract_entries, entries_per_byte, together=1)
    return buckets.applyInArrow(select_duplicates, _dtype_to_ddl(entry_dtype))


def find_duplicate_entries_with_counts(
    texts: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], np.ndarray],
    entry_dtype: np.dtype,
    entries_per_byte: float,
    source_fields: Sequence[str],
) -> DataFrame:
    """Like ``find_duplicate_entries``, with per-key aggregates that save a group-by and a join.

    ``holders`` is the number of entries with the key, and ``source`` is the lexicographic minimum
    of their ``source_fields``. Both are null in all entries of a hot key that had to be salted.
    """

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        return _add_key_counts(
            *_deserialize_entries(bucket, entry_dtype), source_fields
        )

    aggregates_ddl = f"holders long, source struct<{_dtype_to_ddl(entry_dtype[list(source_fields)])}>"
    buckets = _group_by_bucket(
        texts, extract_entries, entries_per_byte, _MAX_COLOCATED_ENTRIES
    )
    return buckets.applyInArrow(
        aggregate_bucket, f"{_dtype_to_ddl(entry_dtype)}, {aggregates_ddl}"
    )


def _dtype_to_ddl(entry_dtype: np.dtype) -> str:
    return ", ".join(
        f"{name} {_SQL_TYPES[entry_dtype[name]]}" for name in entry_dtype.names
    )


def _group_by_bucket(
    texts: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], np.ndarray],
    entries_per_byte: float,
    together: int,
) -> GroupedData:
    """Serialize the entries and group them by bucket.

    A key with more than ``together`` entries in a chunk is salted and flagged ``known`` there.
    """
    required_buckets = int(text_bytes(texts) * entries_per_byte / _CHUNK_ENTRIES)
    n_buckets = max(required_buckets, 3 * get_shuffle_partitions(texts.sparkSession))

    def serialize_partition(blocks: Batches) -> Batches:
        for chunk in _concat_into_chunks(map(extract_entries, blocks)):
            yield from _serialize_entries(chunk, n_buckets, together)

    blobs = map_blocks(
        texts, serialize_partition, "bucket long, known boolean, entries binary"
    )
    return blobs.groupBy("bucket")


def _concat_into_chunks(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = []
    for array in arrays:
        buffer.append(array)
        if sum(map(len, buffer)) >= _CHUNK_ENTRIES:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _serialize_entries(entries: np.ndarray, buckets: int, together: int) -> Batches:
    keys = entries["key"].copy()
    key_order = np.argsort(keys)
    is_group_start = changes(keys[key_order])
    group_sizes = np.diff(np.flatnonzero(is_group_start), append=len(keys))
    salted_indices = np.flatnonzero(
        ~is_group_start & np.repeat(group_sizes > together, group_sizes)
    )
    is_known_duplicate = np.zeros(len(keys), bool)
    is_known_duplicate[key_order[salted_indices]] = is_known_duplicate[
        key_order[salted_indices - 1]
    ] = True
    bucket_ids = keys % buckets
    bucket_ids[key_order[salted_indices]] = (
        mix64(keys[key_order[salted_indices]], salted_indices) % buckets
    )
    # Downcast, because NumPy sorts integers of up to 16 bits in linear time.
    downcast_ids = bucket_ids.astype(np.min_scalar_type(buckets))
    for flag in (False, True):
        indices = np.flatnonzero(is_known_duplicate == flag)
        indices = indices[np.argsort(downcast_ids[indices], kind="stable")]
        starts = np.flatnonzero(changes(downcast_ids[indices]))
        blob_buckets = bucket_ids[indices[starts]]
        blobs = to_binary_array(entries.take(indices), np.append(starts, len(indices)))
        yield pa.record_batch(
            {
                "bucket": blob_buckets,
                "known": np.full(len(blob_buckets), flag),
                "entries": blobs,
            }
        )


def _deserialize_entries(
    bucket: pa.Table, entry_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    blobs = bucket["entries"].to_pylist()
    entries = np.frombuffer(b"".join(blobs), entry_dtype)
    counts = [len(blob) // entry_dtype.itemsize for blob in blobs]
    return entries, np.repeat(bucket["known"].to_numpy(), counts)


def _add_key_counts(
    entries: np.ndarray, is_known_duplicate: np.ndarray, source_fields: Sequence[str]
) -> pa.Table:
    keys = entries["key"].copy()
    key_order = np.argsort(keys)
    starts = np.flatnonzero(changes(keys[key_order]))
    sizes = np.diff(starts, append=len(keys))
    is_salted = np.logical_or.reduceat(is_known_duplicate[key_order], starts)
    is_duplicate = is_salted | (sizes > 1)
    entries, sizes = (
        entries.take(key_order[np.repeat(is_duplicate, sizes)]),
        sizes[is_duplicate],
    )
    starts = counts_to_offsets(sizes)[:-1]
    is_salted = np.repeat(is_salted[is_duplicate], sizes)

    source_columns = []
    is_min = np.ones(len(entries), bool)
    for name in source_fields:
        values = np.where(is_min, entries[name], np.iinfo(entries.dtype[name]).max)
        source_columns.append(np.repeat(np.minimum.reduceat(values, starts), sizes))
        is_min &= values == source_columns[-1]
    return pa.table(
        {
            **{name: entries[name] for name in entries.dtype.names},
            "holders": pa.array(np.repeat(sizes, sizes), mask=is_salted),
            "source": pa.StructArray.from_arrays(
                source_columns, list(source_fields), mask=pa.array(is_salted)
            ),
        }
    )
