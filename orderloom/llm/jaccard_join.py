"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Similar pairs are found with signature trees. A single tree over the whole corpus would have
saturated bitmaps in its upper nodes and prune nothing, so Spark first partitions the sets into
blocks, without losing any matching pair:

1. Apply a prefix filter: similar sets share many of their smallest hashes, so skip any that don't.
2. Deduplicate identical sets into a single node.
3. Assign nodes to blocks by their rarest shingles and run the tree join per block (``set_blocks``).

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm import links, set_blocks
from orderloom.llm.arrays import changes, counts_to_offsets, concat_ranges
from orderloom.llm.repeats import find_duplicate_entries
from orderloom.llm.tables import (
    semi_join_keys,
    anti_join_keys,
    flag_matching_keys,
    store,
    workspace,
)
from orderloom.llm.tasks import Batches, to_list_array, map_blocks
from orderloom.llm.words import WordSpans, ngram_hashes
from orderloom.operators.joins import lookup

_PREFIX_DTYPE = np.dtype([("key", "i8"), ("owner", "i8"), ("needed", "i4")])
# Extra prefix length, as a percentage of set size, beyond the shingles a similar set may lack.
_PREFIX_EXTENSION_PERCENT = 12


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    count_links: bool = False,
) -> DataFrame:
    """Link documents whose shingle sets satisfy ``100 * intersection >= min_percent * union``.

    A shingle set contains the distinct n-grams of ``shingle_words`` words, after ASCII lowercasing.
    A shorter text has a single shingle. A null or blank text has none and is never linked. Every
    row counts as a document, even if its id is null or duplicated. The result has one row per input
    row, with ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum non-null id in the row's
    connected component, including its own). Other input columns are dropped.

    ``count_links`` adds ``n_links``, the number of other rows linked directly. Its cost is
    quadratic in the number of distinct texts in a group, though distributed across tasks.
    """
    grouped = _group_near_duplicates(documents, shingle_words, min_percent, count_links)
    result = grouped.selectExpr(
        "id AS doc_id", "size AS n_shingles", "component_id", "n_links"
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep one row per ``jaccard_join`` component and all unlinked rows, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by a hash
    of the text, then by a hash of the whole row, so exact duplicates are also reduced to one row.
    """
    linked = _group_near_duplicates(documents, shingle_words, min_percent).dropna(
        subset="component"
    )
    doc_counts = linked.groupBy("component", "id", "owner").count()
    sort_key = F.struct(F.isnull("id"), "id", "owner")
    canonical = doc_counts.groupBy("component").agg(
        F.min_by("owner", sort_key).alias("first")
    )
    duplicates = store(
        lookup(doc_counts, canonical, ["component"]).filter(
            "owner <> first OR count > 1"
        )
    )
    unique_docs = anti_join_keys(
        documents, _document_hash(), duplicates.select("owner")
    )
    tied_keys = duplicates.filter("owner = first").select("owner")
    if tied_keys.isEmpty():
        return unique_docs
    rows = semi_join_keys(documents, _document_hash(), tied_keys).select(
        _document_hash(), F.struct("*").alias("row")
    )
    deduped = rows.groupBy("owner").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unique_docs.union(deduped.select("row.*"))


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
    words = WordSpans(pc.ascii_lower(texts))
    shingles, offsets = words.ngrams(shingle_words)

    def iter_shingle_sets() -> Iterator[np.ndarray]:
        for start, end, first_word, count in zip(
            offsets, offsets[1:], words.offsets, words.counts
        ):
            if 0 < count < shingle_words:
                yield ngram_hashes(words.hashes[first_word : first_word + count], count)
            else:
                hashes = np.sort(shingles[start:end])
                yield hashes[changes(hashes)]

    sets = list(iter_shingle_sets())
    return np.concatenate(sets).view(np.int64), counts_to_offsets(
        [len(hashes) for hashes in sets]
    )


def _document_hash() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias(
        "owner"
    )


def _group_near_duplicates(
    documents: DataFrame, shingle_words: int, percent: int, count_links: bool = False
) -> DataFrame:
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingles need a word, and min_percent must be from 1 to 100")
    texts = documents.select(
        F.col("doc_id").cast("long").alias("id"),
        _document_hash(),
        F.col("text").cast("string"),
    )
    with workspace() as materialize:
        candidates = materialize(_find_candidates(texts, shingle_words, percent))
        sets = map_blocks(
            flag_matching_keys(texts, F.col("owner"), candidates, "suspect"),
            partial(_build_set_records, shingle_words=shingle_words),
            "id long, owner long, size long, shingles array<long>",
        )
        sets = materialize(sets.select("*", *links.fingerprint("shingles")))
        nodes = materialize(links.build_distinct_nodes(sets, "size", "shingles"))
        join_blocks = set_blocks.count_links if count_links else set_blocks.connect
        summaries = join_blocks(
            materialize(set_blocks.assign_blocks(nodes, percent)), percent, materialize
        )
        return store(
            links.assign_components(
                sets.drop("shingles"), nodes, summaries, materialize
            )
        )


def _find_candidates(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Return the document hash (``owner``) of each text that passes the prefix filter."""
    build_entries = partial(
        _build_prefix_entries, shingle_words=shingle_words, percent=percent
    )
    entries_per_byte = (100 - percent + _PREFIX_EXTENSION_PERCENT) / 100 / 6
    return (
        find_duplicate_entries(texts, build_entries, _PREFIX_DTYPE, entries_per_byte)
        .groupBy("owner", "needed")
        .count()
        .filter("count >= needed")
        .select("owner")
    )


def _build_prefix_entries(
    block: pa.RecordBatch, shingle_words: int, percent: int
) -> np.ndarray:
    """Return each set's smallest hashes: as many as a similar set may lack, plus an extension.

    Given two similar sets, take the one whose prefix ends at the lower hash. Any hash in its prefix
    that occurs in the other set is also in that set's prefix, so the prefixes overlap by at least
    the extension length of the smaller set.
    """

    def ceil_percent(sizes: np.ndarray, percentage: int) -> np.ndarray:
        return (sizes * percentage + 99) // 100

    shingles, offsets = build_shingle_sets(block["text"], shingle_words)
    sizes = np.diff(offsets)
    extension_percent = min(_PREFIX_EXTENSION_PERCENT, percent)
    min_overlap = ceil_percent(sizes, percent)
    prefix_lengths = sizes - min_overlap + ceil_percent(sizes, extension_percent)
    entries = np.empty(prefix_lengths.sum(), _PREFIX_DTYPE)
    entries["key"] = shingles[concat_ranges(offsets[:-1], prefix_lengths)]
    entries["owner"] = np.repeat(block["owner"].to_numpy(), prefix_lengths)
    entries["needed"] = np.repeat(
        ceil_percent(min_overlap, extension_percent), prefix_lengths
    )
    return entries


def _build_set_records(blocks: Batches, shingle_words: int) -> Batches:
    for block in blocks:
        shingles, offsets = build_shingle_sets(block["text"], shingle_words)
        candidate_shingles = pc.if_else(
            block["suspect"], to_list_array(shingles, offsets), None
        )
        records = block.select(["id", "owner"]).append_column("size", np.diff(offsets))
        yield records.append_column("shingles", candidate_shingles)
