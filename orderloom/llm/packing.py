"""Pack tokenized documents into training sequences using best-two-fit bin packing.

See Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991).
"""

from bisect import bisect_right, insort
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from orderloom.llm.bpe import ENCODING_BLOCK_BYTES, Tokenizer, shared_tokenizer
from orderloom.llm.tables import text_bytes
from orderloom.llm.tasks import Batches, to_binary_array, map_blocks
from orderloom.session import get_shuffle_partitions

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_SORT_COLUMNS = ("doc_id", "piece", "token_ids")
_POOLS_PER_TASK = 64


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 2048,
    end_id: int = 0,
    pool_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize documents and bin-pack them into sequences of at most ``capacity`` tokens.

    ``end_id`` is appended to every document, so null or empty text yields one token. Only documents
    longer than ``capacity`` are split, into full chunks and a remainder. Every row is packed,
    including duplicates and null ids. Other columns are dropped. Returns one row per chunk:

    - ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document) and ``length``;
    - ``token_ids``, as little-endian unsigned 32-bit integers;
    - ``sequence_id`` and the chunk's ``offset`` in that sequence, where chunks are contiguous
      from 0.

    A single round-robin shuffle gives every task the same mix of lengths and avoids skew by id or
    source. Each task packs a pool of ``pool_bytes`` of token ids at a time and carries its
    least-filled sequence over to the next pool. Chunks of equal length are packed in id order.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    broadcast_tokenizer = shared_tokenizer(
        documents.sparkSession.sparkContext, tokenizer
    )
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    tokenize = partial(
        _tokenize_and_chunk,
        tokenizer=broadcast_tokenizer,
        capacity=capacity,
        end_id=end_id,
    )
    # Token ids take up to about twice as many bytes as their text.
    n_pools = 1 + 2 * text_bytes(texts) // pool_bytes
    n_partitions = max(
        min(n_pools, get_shuffle_partitions(documents.sparkSession)),
        n_pools // _POOLS_PER_TASK,
    )
    pack = partial(_pack_pools, capacity=capacity, pool_bytes=pool_bytes)
    return (
        map_blocks(texts, tokenize, _CHUNK_SCHEMA, ENCODING_BLOCK_BYTES)
        .repartition(n_partitions)
        # Sort deterministically so that a retried task produces the same sequences.
        .sortWithinPartitions(F.xxhash64("doc_id", "piece"), *_SORT_COLUMNS)
        .mapInArrow(pack, f"{_CHUNK_SCHEMA}, sequence_id long, offset long")
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Group chunks into one row per sequence, with ``token_ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return each bin as a list of indices into ``lengths``.

    Each bin is filled greedily with the longest item that fits. Then, if it holds more than one
    item, its shortest is swapped for the two unpacked items that best fill the available space.
    Swaps repeat for as long as they make the bin fuller.
    """
    unpacked, bins = _UnpackedItems(lengths), []
    while unpacked.sizes:
        items, free_space = [], capacity
        while size := unpacked.longest_within(free_space):
            items.append(unpacked.take(size))
            free_space -= size
        while free_space and len(items) > 1:
            shortest = min(items, key=lengths.__getitem__)
            pair = unpacked.best_pair_within(free_space + lengths[shortest])
            if sum(pair) <= lengths[shortest]:
                break
            items.remove(shortest)
            items.extend(map(unpacked.take, pair))
            unpacked.put(shortest, lengths[shortest])
            free_space -= sum(pair) - lengths[shortest]
        bins.append(items)
    return bins


class _UnpackedItems:
    """Unpacked items indexed by size. ``sizes`` lists the available sizes in ascending order."""

    def __init__(self, lengths: list[int]):
        self.sizes: list[int] = []
        self._items = defaultdict(list)
        for item in reversed(range(len(lengths))):
            self.put(item, lengths[item])

    def put(self, item: int, size: int) -> None:
        if not self._items[size]:
            insort(self.sizes, size)
        self._items[size].append(item)

    def take(self, size: int) -> int:
        if len(self._items[size]) == 1:
            del self.sizes[bisect_right(self.sizes, size) - 1]
        return self._items[size].pop()

    def longest_within(self, free_space: int) -> int:
        n_fitting = bisect_right(self.sizes, free_space)
        return self.sizes[n_fitting - 1] if n_fitting else 0

    def best_pair_within(self, free_space: int) -> tuple[int, int]:
        best = (0, 0)
        low = 0
        high = bisect_right(self.sizes, free_space) - 1
        while low <= high:
            short, long = self.sizes[low], self.sizes[high]
            if short + long > free_space:
                high -= 1
                continue
            # Break ties by the most balanced pair, which saves small items for small gaps.
            if short + long >= sum(best) and (
                low < high or len(self._items[short]) > 1
            ):
                best = (long, short)
            low += 1
        return best


def _tokenize_and_chunk(
    blocks: Batches, tokenizer: Broadcast, capacity: int, end_id: int
) -> Batches:
    for block in blocks:
        token_ids, offsets = tokenizer.value.encode(block["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<i4", copy=False)
        offsets = offsets + np.arange(len(offsets))
        chunk_counts = -(-np.diff(offsets) // capacity)
        doc_idx = offsets_to_parent_indices(counts_to_offsets(chunk_counts))
        chunk_idx = concat_ranges(0, chunk_counts)
        chunk_offsets = np.append(
            offsets[doc_idx] + chunk_idx * capacity, len(token_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": chunk_idx * capacity,
                "length": np.diff(chunk_offsets),
                "token_ids": to_binary_array(token_ids, chunk_offsets),
            }
        )


def _pack_pools(batches: Batches, capacity: int, pool_bytes: int) -> Batches:
    pool, next_id = [], TaskContext.get().partitionId() << 32
    for batch in batches:
        if sum(buffered.nbytes for buffered in pool) >= pool_bytes:
            packed = _assign_sequences(pa.Table.from_batches(pool), capacity, next_id)
            next_id = pc.max(packed["sequence_id"]).as_py()
            is_carryover = pc.equal(packed["sequence_id"], next_id)
            pool = packed.filter(is_carryover).select(batch.column_names).to_batches()
            yield from packed.filter(pc.invert(is_carryover)).to_batches()
        pool.append(batch)
    if pool:
        yield from _assign_sequences(
            pa.Table.from_batches(pool), capacity, next_id
        ).to_batches()


def _assign_sequences(pool: pa.Table, capacity: int, first_id: int) -> pa.Table:
    """Add each chunk's ``sequence_id`` and ``offset``, numbering sequences fullest first."""
    order = pc.sort_indices(
        pool, [(name, "ascending") for name in _SORT_COLUMNS]
    ).to_numpy()
    lengths = pool["length"].to_numpy()[order]
    bins = sorted(
        best_two_fit(lengths.tolist(), capacity),
        key=lambda items: -lengths[items].sum(),
    )
    items = np.concatenate(bins)
    bin_offsets = counts_to_offsets([len(bin_items) for bin_items in bins])
    bin_idx = offsets_to_parent_indices(bin_offsets)
    token_offsets = counts_to_offsets(lengths[items])
    sequence_ids, offsets = np.empty((2, len(pool)), np.int64)
    sequence_ids[order[items]] = first_id + bin_idx
    offsets[order[items]] = token_offsets[:-1] - token_offsets[bin_offsets[bin_idx]]
    return pool.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    )
