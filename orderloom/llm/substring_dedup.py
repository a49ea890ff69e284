"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Compute compact windows for every text under several hash functions.
2. Match each window whose MinHash occurs earlier with the first document that contains it, its
   *source*. This is an aggregation, so a passage in a million documents causes no pairwise blowup.
3. Interval-join across the hash functions to find the runs on which enough of them agree (vote).
4. Join these candidate spans to their sources and verify the Jaccard similarity of each run.
5. Compare unverified runs on which all hash functions agree with each other, by fingerprint. A
   window's source may contain only part of the passage and mask its true first occurrence.
6. Compare each run that has enough votes but is not fully removed with the other documents that
   share its MinHashes. An exact shingle filter prunes only those that cannot remove more words.

Exact duplicates are never missed, because all of their windows occur earlier. If the first
occurrence is not in one of those windows' sources, then it has the same sources itself, and either
both occurrences are verified or both reach step 5.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    changes,
    interval_coverage,
    mix64,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    slice_by_size,
    segment_sums,
)
from orderloom.llm.compact_windows import compact_windows
from orderloom.llm.links import explode_partition_ids
from orderloom.llm.passages import (
    PassageMatchRule,
    choose_probes,
    join_intervals,
    merge_intervals,
    window_fingerprints,
    verify_runs,
)
from orderloom.llm.repeats import find_duplicate_entries_with_counts
from orderloom.llm.tables import (
    DOCUMENT_KEY,
    apply_decisions,
    semi_join_keys,
    select_key_and_text,
    store,
    texts_of,
    workspace,
)
from orderloom.llm.tasks import (
    Batches,
    to_binary_array,
    to_list_array,
    map_blocks,
    apply_text_udf,
    to_struct_array,
)
from orderloom.llm.words import WordSpans, to_byte_buffer
from orderloom.operators.joins import broadcast_if_small, lookup, prefilter_by_bitmap
from orderloom.session import Materializer

# Approximate maximum number of shingles verified against one replica of a source document.
PART_SHINGLES = 50_000
# Approximate number of postings probed per shingle in the first pass, and the growth per pass.
FIRST_HOLDERS, MORE_HOLDERS = 8, 32

# Approximate number of shingles, across documents, that a task processes per chunk.
_CHUNK_SHINGLES = 1 << 16
_WINDOW_DTYPE = np.dtype(
    [("key", "i8"), ("doc", "i8"), ("version", "i8"), ("first", "i4"), ("last", "i4")]
)
_SHINGLE_DTYPE = np.dtype(
    [("key", "i8"), ("doc", "i8"), ("version", "i8"), ("at", "i4")]
)
_CANDIDATE_SPANS_SCHEMA = """
    doc long, version long, target struct<doc: long, version: long>, start long, size long,
    shingles binary, unanimous binary
"""
_PROBES_SCHEMA = """
    target struct<doc: long, version: long>, at long, keys array<long>, holders long, start long,
    size long, shingles binary, unanimous binary
"""
_SPANS_SCHEMA = "doc long, version long, start long, end long, source long"
_MATCHES_SCHEMA = f"{_SPANS_SCHEMA}, key long"
_RESULT_SCHEMA = """
    text string, n_words long, n_removed_words long,
    passages array<struct<start: long, end: long, source_doc_id: long>>
"""


def dedup_substrings(
    documents: DataFrame, rule: PassageMatchRule = PassageMatchRule()
) -> DataFrame:
    """Remove passages from ``text`` that duplicate an earlier document according to ``rule``.

    Preserves the first occurrence, duplicates within a document and the whitespace around removed
    passages. Adds ``n_words`` (before removal), ``n_removed_words`` and ``passages``. Each passage
    has zero-based word offsets ``start`` and ``end`` (exclusive), and the ``source_doc_id`` of the
    document that its beginning duplicates.

    A null text stays null and has no words. Rows with the same id and text count as one document.
    Different texts with the same id are ordered by hash. A source with a null id is reported as
    the maximum long value.
    """
    with workspace() as keep:
        spans, holders = _search_first_pass(documents, rule, keep)
        removals = store(
            _collect_spans_by_document(_completed(spans, holders, rule, keep))
        )
    return apply_decisions(
        documents,
        removals,
        lambda removal: apply_text_udf(
            _remove_spans, _RESULT_SCHEMA, spans=removal["spans"]
        ),
    )


def _search_first_pass(
    documents: DataFrame, rule: PassageMatchRule, materialize_result: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the spans from steps 1-5 and the documents for step 6, dropping all other tables."""
    build_windows = partial(_build_window_entries, rule=rule)
    windows_per_byte = rule.hash_functions * 2 / rule.width / 6
    with workspace() as keep:
        windows = find_duplicate_entries_with_counts(
            select_key_and_text(documents),
            build_windows,
            _WINDOW_DTYPE,
            windows_per_byte,
            DOCUMENT_KEY,
        )
        windows = keep(windows)
        candidate_docs = keep(_find_candidate_documents(windows, rule, keep))
        targets = candidate_docs.drop("key").join(
            texts_of(documents, candidate_docs), DOCUMENT_KEY
        )
        candidate_spans = keep(
            map_blocks(
                targets,
                partial(_generate_candidate_spans, rule=rule),
                _CANDIDATE_SPANS_SCHEMA,
            )
        )
        matches = keep(
            _find_matches(partial(texts_of, documents), candidate_spans, rule, keep)
        )
        fingerprint_matches = _with_source(
            matches.filter("key IS NOT NULL").drop("source")
        )
        fingerprint_matches = fingerprint_matches.withColumn(
            "source", F.col("source.doc")
        )
        spans = materialize_result(
            _merge_spans(
                matches.filter("key IS NULL")
                .unionByName(fingerprint_matches)
                .drop("key")
            )
        )
        holders = keep(_find_source_windows(windows, candidate_docs, spans, rule, keep))
        return spans, materialize_result(
            holders.join(texts_of(documents, holders), DOCUMENT_KEY)
        )


def _aggregate_hot_keys(entries: DataFrame, keep: Materializer) -> DataFrame:
    """Return the uncounted hot-key entries, with their ``holders`` count and ``source`` filled in."""
    hot_entries = entries.filter("holders IS NULL").drop("holders", "source")
    source = F.min(F.struct(*DOCUMENT_KEY)).alias("source")
    key_stats = keep(
        hot_entries.groupBy("key").agg(F.count("*").alias("holders"), source)
    )
    return hot_entries.join(broadcast_if_small(key_stats, key_stats.count()), "key")


def _with_source(rows: DataFrame) -> DataFrame:
    """Return rows whose ``key`` occurs in an earlier document, with the earliest as ``source``."""
    doc_key = F.struct(*DOCUMENT_KEY)
    key_stats = rows.groupBy("key").agg(
        F.min(doc_key).alias("source"), F.max(doc_key).alias("latest")
    )
    sources = key_stats.filter("source < latest").drop("latest")
    return lookup(rows, sources, ["key"]).filter(F.col("source") < doc_key)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans, since step 5 emits one for each word that starts a duplicate run."""
    sorted_spans = spans.repartition(*DOCUMENT_KEY).sortWithinPartitions(
        *DOCUMENT_KEY, "start", "source"
    )
    return sorted_spans.mapInArrow(_merge_span_batches, _SPANS_SCHEMA)


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    span = F.struct("start", "source", "end")
    return spans.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )


def _collect_lists_by_document(rows: DataFrame, *names: str) -> DataFrame:
    """Collect one list per column for each document, which is cheaper than a list of structs."""
    lists = (F.collect_list(name).alias(name) for name in names)
    return rows.repartition(*DOCUMENT_KEY).groupBy(*DOCUMENT_KEY).agg(*lists)


def _find_candidate_documents(
    windows: DataFrame, rule: PassageMatchRule, keep: Materializer
) -> DataFrame:
    """Return documents where a run has enough votes, with lists of their matched windows."""
    # At least min_votes windows overlap if that many start before any of them ends.
    shifted_starts = F.slice(F.sort_array("first"), rule.min_votes, F.size("first"))
    overlaps = F.zip_with(
        shifted_starts, F.sort_array("last"), lambda first, last: first <= last
    )
    return (
        windows.filter("holders IS NOT NULL")
        .unionByName(_aggregate_hot_keys(windows, keep))
        .filter(F.col("source") < F.struct(*DOCUMENT_KEY))
        .withColumns({f"source_{name}": F.col("source")[name] for name in DOCUMENT_KEY})
        .transform(
            _collect_lists_by_document,
            "key",
            "first",
            "last",
            "source_doc",
            "source_version",
        )
        .filter(F.array_contains(overlaps, True))
    )


def _find_source_windows(
    windows: DataFrame,
    candidate_docs: DataFrame,
    spans: DataFrame,
    rule: PassageMatchRule,
    keep: Materializer,
) -> DataFrame:
    """Return the bounds of the windows that share a key with an unresolved run.

    Identical texts are deduplicated to the document with the lowest id.
    """
    candidate_windows = candidate_docs.select(*DOCUMENT_KEY, "key", "first", "last")
    keys = candidate_windows.join(
        _collect_spans_by_document(spans), DOCUMENT_KEY, "left"
    ).mapInArrow(partial(_find_unresolved_keys, rule=rule), "key long")
    return (
        semi_join_keys(windows, F.col("key"), keep(keys.distinct()))
        .transform(_collect_lists_by_document, "first", "last")
        .withColumns({bound: F.sort_array(bound) for bound in ("first", "last")})
        .groupBy("version", "first", "last")
        .agg(F.min("doc").alias("doc"))
    )


def _completed(
    spans: DataFrame, holders: DataFrame, rule: PassageMatchRule, keep: Materializer
) -> DataFrame:
    """Extend ``spans`` with the passages duplicated among the documents in ``holders``.

    Each pass probes more of a shingle's postings. A document stays pending until all of them are
    probed or it has no removable words left. This resolves a large cluster of near duplicates
    without generating all of its pairs.
    """
    index = _build_shingle_index(holders, rule, keep)
    texts = partial(_lookup_source_texts, holders)
    positions = _collect_lists_by_document(index.filter("turn > 0"), "at", "holders")
    pending = candidate_docs = keep(positions.filter(F.size("at") >= rule.min_shared))
    max_rank = FIRST_HOLDERS
    while not pending.isEmpty():
        targets = pending.join(texts(pending), DOCUMENT_KEY)
        targets = targets.join(_collect_spans_by_document(spans), DOCUMENT_KEY, "left")
        probe_spans = keep(
            map_blocks(targets, partial(_generate_probes, rule=rule), _PROBES_SCHEMA)
        )
        if probe_spans.isEmpty():
            break
        pairs = keep(
            _find_candidate_pairs(probe_spans, index.filter(F.col("turn") <= max_rank))
        )
        candidate_spans = pairs.join(probe_spans, ["target", "at"])
        spans = spans.unionByName(
            keep(_find_matches(texts, candidate_spans, rule, keep).drop("key"))
        )
        unresolved = probe_spans.filter(F.col("holders") > max_rank).select("target.*")
        pending = keep(candidate_docs.join(unresolved, DOCUMENT_KEY, "left_semi"))
        max_rank = max_rank * MORE_HOLDERS
    return spans


def _find_candidate_pairs(probe_spans: DataFrame, index: DataFrame) -> DataFrame:
    """Pair each span (``target``, ``at``) with the distinct earlier documents sharing a key."""
    # Many keys match the same document, and Spark deduplicates flat columns fastest.
    target_columns = [
        F.col("target")[name].alias(f"target_{name}") for name in DOCUMENT_KEY
    ]
    target = F.struct(*(F.col(f"target_{name}").alias(name) for name in DOCUMENT_KEY))
    # Deduplicate both sides, or a shingle repeated within both texts would fan out in the join.
    probes = probe_spans.select(
        *target_columns, "at", F.explode(F.array_distinct("keys")).alias("key")
    )
    postings = (
        prefilter_by_bitmap(index, probes, ["key"], "left_semi")
        .select("key", *DOCUMENT_KEY)
        .distinct()
    )
    return (
        probes.join(postings, "key")
        .filter("doc < target_doc OR doc = target_doc AND version < target_version")
        .select(*DOCUMENT_KEY, "target_doc", "target_version", "at")
        .distinct()
        .select(*DOCUMENT_KEY, target.alias("target"), "at")
    )


def _lookup_source_texts(holders: DataFrame, wanted: DataFrame) -> DataFrame:
    """Like ``texts_of``, for rows that are already deduplicated and have a document key."""
    key = F.xxhash64(*DOCUMENT_KEY)
    return semi_join_keys(
        holders.select(*DOCUMENT_KEY, "text"), key, wanted.select(key)
    )


def _build_shingle_index(
    holders: DataFrame, rule: PassageMatchRule, keep: Materializer
) -> DataFrame:
    """Build an inverted index of the shingles that occur more than once in the windows.

    Each posting has a position ``at``, the shingle's occurrence count ``holders`` and a probe rank
    ``turn``: 0 in the first document with the shingle, and from 1 to ``holders`` in the others.
    The rank is hash-based, because row numbering would sort a hot shingle's postings in one task.
    """
    doc_key = F.struct(*DOCUMENT_KEY)
    hash_fraction = F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(2**32)) / 2**32
    probe_rank = F.when(
        F.col("source") < doc_key, F.floor(hash_fraction * F.col("holders")) + 1
    ).otherwise(0)

    def with_probe_rank(postings: DataFrame) -> DataFrame:
        return keep(postings.withColumn("turn", probe_rank).drop("source"))

    build_shingles = partial(_build_shingle_entries, rule=rule)
    postings = with_probe_rank(
        find_duplicate_entries_with_counts(
            holders, build_shingles, _SHINGLE_DTYPE, 1 / 6, DOCUMENT_KEY
        )
    )
    return postings.filter("holders IS NOT NULL").unionByName(
        with_probe_rank(_aggregate_hot_keys(postings, keep))
    )


def _find_matches(
    texts: Callable[[DataFrame], DataFrame],
    candidate_spans: DataFrame,
    rule: PassageMatchRule,
    keep: Materializer,
) -> DataFrame:
    """Return verified word spans, and unverified unanimous runs with a fingerprint as ``key``."""
    n_salts = F.ceil(F.sum("size") / PART_SHINGLES).alias("parts")
    salt_counts = keep(candidate_spans.groupBy(*DOCUMENT_KEY).agg(n_salts))
    hot_sources = salt_counts.filter("parts > 1")
    hot_sources = broadcast_if_small(hot_sources, hot_sources.count())

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.join(hot_sources, DOCUMENT_KEY, "left")
            .fillna(1, ["parts"])
            .withColumn("part", salt)
        )

    sources = (
        with_salt(candidate_spans, F.pmod(F.xxhash64("target", "start"), "parts"))
        .repartition(*DOCUMENT_KEY, "part")
        .groupBy(*DOCUMENT_KEY, "part")
        .agg(
            F.collect_list(F.struct("target", "start", "shingles", "unanimous")).alias(
                "bundle"
            )
        )
        .join(
            with_salt(texts(salt_counts), explode_partition_ids("parts")),
            [*DOCUMENT_KEY, "part"],
        )
    )
    return map_blocks(sources, partial(_verify_candidates, rule=rule), _MATCHES_SCHEMA)


def _build_window_entries(block: pa.RecordBatch, rule: PassageMatchRule) -> np.ndarray:
    shingles, offsets = WordSpans(block["text"]).ngrams(rule.shingle_words)
    windows = (
        compact_windows(shingles, offsets, rule.width, seed)
        for seed in range(rule.hash_functions)
    )
    rows, keys, first, last = map(np.concatenate, zip(*windows))
    doc_keys = (block[name].to_numpy()[rows] for name in DOCUMENT_KEY)
    return np.asarray(np.rec.fromarrays([keys, *doc_keys, first, last], _WINDOW_DTYPE))


def _hash_shingles_32(
    block: pa.RecordBatch, rule: PassageMatchRule
) -> tuple[np.ndarray, np.ndarray]:
    """Hash shingles to 32 bits, which is enough to compare a passage with a single document."""
    shingles, offsets = WordSpans(block["text"]).ngrams(rule.shingle_words)
    return shingles.astype(np.uint32), offsets


def _flatten_columns(block: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [block[name].flatten().to_numpy() for name in names]


def _generate_candidate_spans(blocks: Batches, rule: PassageMatchRule) -> Batches:
    for block in blocks:
        shingles, offsets = _hash_shingles_32(block, rule)
        rows = offsets_to_parent_indices(
            counts_to_offsets(block["first"].value_lengths().to_numpy())
        )
        first, last = (
            bound + offsets[rows] for bound in _flatten_columns(block, "first", "last")
        )
        source_doc, source_version = _flatten_columns(
            block, "source_doc", "source_version"
        )
        pair_keys = mix64(mix64(source_version, source_doc), rows)
        votes, window_indices, starts, ends = join_intervals(
            first, last, pair_keys, rule.min_votes
        )
        rows, n_runs = rows[window_indices], ends - starts
        sizes = n_runs + rule.width - 1
        unanimous = votes[concat_ranges(starts, n_runs)] >= rule.hash_functions
        yield pa.record_batch(
            {
                "doc": source_doc[window_indices],
                "version": source_version[window_indices],
                "target": block.select(DOCUMENT_KEY).take(rows).to_struct_array(),
                "start": starts - offsets[rows],
                "size": sizes,
                "shingles": to_binary_array(
                    shingles[concat_ranges(starts, sizes)], counts_to_offsets(sizes)
                ),
                "unanimous": to_binary_array(unanimous, counts_to_offsets(n_runs)),
            }
        )


def _merge_span_batches(batches: Batches) -> Batches:
    for batch in batches:
        doc, version, start, end = (
            batch[name].to_numpy() for name in (*DOCUMENT_KEY, "start", "end")
        )
        first_indices, _, ends = merge_intervals(
            start, end, np.cumsum(changes(doc) | changes(version))
        )
        yield batch.take(first_indices).set_column(
            batch.column_names.index("end"), "end", pa.array(ends)
        )


def _removed_word_mask(spans: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by ``spans``, clipped to each text's ``offsets`` range."""
    rows = offsets_to_parent_indices(
        counts_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    bounds = (spans.flatten().field(name).to_numpy() for name in ("start", "end"))
    starts, ends = (
        np.minimum(bound + offsets[rows], offsets[rows + 1]) for bound in bounds
    )
    return interval_coverage(starts, ends, offsets[-1]) > 0


def _find_unresolved_keys(batches: Batches, rule: PassageMatchRule) -> Batches:
    """Yield the MinHashes of runs that have enough votes but are not fully covered by spans."""
    for batch in batches:
        counts, (last_positions,) = batch[
            "last"
        ].value_lengths().to_numpy(), _flatten_columns(batch, "last")
        n_words = (
            np.maximum.reduceat(last_positions, counts_to_offsets(counts)[:-1])
            + rule.min_words
        )
        for chunk in slice_by_size(n_words, _CHUNK_SHINGLES):
            block, offsets = batch[chunk], counts_to_offsets(n_words[chunk])
            shift = np.repeat(offsets[:-1], counts[chunk])
            first, last = (
                bound + shift for bound in _flatten_columns(block, "first", "last")
            )
            retained_cumsum = counts_to_offsets(
                ~_removed_word_mask(block["spans"], offsets)
            )
            has_retained_word = (
                retained_cumsum[rule.min_words :] > retained_cumsum[: -rule.min_words]
            )
            votes = interval_coverage(first, last + 1, len(has_retained_word))
            unresolved_cumsum = counts_to_offsets(
                (votes >= rule.min_votes) & has_retained_word
            )
            keys = (
                block["key"]
                .flatten()
                .filter(unresolved_cumsum[last + 1] > unresolved_cumsum[first])
            )
            yield pa.record_batch({"key": keys})


def _build_shingle_entries(block: pa.RecordBatch, rule: PassageMatchRule) -> np.ndarray:
    shingles, offsets = WordSpans(block["text"]).ngrams(rule.shingle_words)
    shift = np.repeat(offsets[:-1], block["first"].value_lengths().to_numpy())
    first, last = (bound + shift for bound in _flatten_columns(block, "first", "last"))
    covered = np.flatnonzero(interval_coverage(first, last + rule.width, len(shingles)))
    rows = offsets_to_parent_indices(offsets)[covered]
    doc_keys = (block[name].to_numpy()[rows] for name in DOCUMENT_KEY)
    columns = [shingles[covered].view(np.int64), *doc_keys, covered - offsets[rows]]
    return np.asarray(np.rec.fromarrays(columns, _SHINGLE_DTYPE))


def _generate_probes(blocks: Batches, rule: PassageMatchRule) -> Batches:
    """Yield spans that may have more words to remove, with ``keys`` to look up their sources."""
    for block in blocks:
        shingles, offsets = WordSpans(block["text"]).ngrams(rule.shingle_words)
        shift = np.repeat(offsets[:-1], block["at"].value_lengths().to_numpy())
        positions, counts = _flatten_columns(block, "at", "holders")
        frequencies = np.zeros(len(shingles), np.int64)
        frequencies[positions + shift] = counts
        word_offsets = counts_to_offsets(np.diff(offsets) + rule.shingle_words - 1)
        removed_masks = np.split(
            _removed_word_mask(block["spans"], word_offsets), word_offsets[1:-1]
        )
        doc_probes = []
        for removed_mask, start, end in zip(removed_masks, offsets, offsets[1:]):
            doc_probes.append(
                np.stack(choose_probes(frequencies[start:end], removed_mask, rule))
                + start
            )
        probes, starts, ends = np.hstack(doc_probes)
        if not len(probes):
            continue
        # Nearby probes usually match the same sources, so group them into one candidate span.
        rows = np.searchsorted(offsets, probes, "right") - 1
        positions = probes - offsets[rows]
        first_indices = np.flatnonzero(
            changes(rows) | changes(positions // (4 * rule.min_words))
        )
        rows = rows[first_indices]
        starts = starts[first_indices]
        n_runs = np.maximum.reduceat(ends, first_indices) - starts
        sizes = n_runs + rule.width - 1
        shingles_32 = shingles[concat_ranges(starts, sizes)].astype(np.uint32)
        yield pa.record_batch(
            {
                "target": block.select(DOCUMENT_KEY).take(rows).to_struct_array(),
                "at": positions[first_indices],
                "keys": to_list_array(
                    shingles[probes].view(np.int64),
                    np.append(first_indices, len(probes)),
                ),
                "holders": np.maximum.reduceat(frequencies[probes], first_indices),
                "start": starts - offsets[rows],
                "size": sizes,
                "shingles": to_binary_array(shingles_32, counts_to_offsets(sizes)),
                "unanimous": to_binary_array(
                    np.zeros(n_runs.sum(), bool), counts_to_offsets(n_runs)
                ),
            }
        )


def _verify_candidates(blocks: Batches, rule: PassageMatchRule) -> Batches:
    for block in blocks:
        n_runs = pc.binary_length(
            block["bundle"].flatten().field("unanimous")
        ).to_numpy()
        bundle_offsets = counts_to_offsets(block["bundle"].value_lengths().to_numpy())
        for chunk in slice_by_size(
            segment_sums(n_runs + rule.width - 1, bundle_offsets), _CHUNK_SHINGLES
        ):
            yield _verify_bundles(block[chunk], rule)


def _verify_bundles(block: pa.RecordBatch, rule: PassageMatchRule) -> pa.RecordBatch:
    source_shingles, source_offsets = _hash_shingles_32(block, rule)
    candidates = block["bundle"].flatten()
    bundle_offsets = counts_to_offsets(block["bundle"].value_lengths().to_numpy())
    data, offsets = to_byte_buffer(candidates.field("shingles"))
    shingles = data.view(source_shingles.dtype)
    offsets = offsets // source_shingles.itemsize
    unresolved, run_offsets = to_byte_buffer(candidates.field("unanimous"))
    unresolved = unresolved.astype(bool)
    parent_indices = offsets_to_parent_indices(run_offsets)
    starts = concat_ranges(offsets[:-1], np.diff(run_offsets))

    runs, first, last = verify_runs(
        shingles,
        starts,
        source_shingles,
        rule,
        (offsets[bundle_offsets], source_offsets),
    )
    spans = np.stack(
        merge_intervals(first, last + rule.shingle_words, parent_indices[runs])
    )
    # After trimming to the words shared with the source, a span may be shorter than min_words.
    first_indices, span_starts, span_ends = spans[
        :, spans[2] - spans[1] >= rule.min_words
    ]
    unresolved[runs[last - first == rule.width - 1]] = False

    output_runs = np.concatenate((runs[first_indices], np.flatnonzero(unresolved)))
    candidate_indices = parent_indices[output_runs]
    shift = (candidates.field("start").to_numpy() - offsets[:-1])[candidate_indices]
    keys = window_fingerprints(shingles, rule.width)[starts[output_runs]]
    columns = [
        *(
            candidates.field("target").field(name).to_numpy()[candidate_indices]
            for name in DOCUMENT_KEY
        ),
        np.concatenate((span_starts, starts[unresolved])) + shift,
        np.concatenate((span_ends, starts[unresolved] + rule.min_words)) + shift,
        block["doc"].to_numpy()[
            offsets_to_parent_indices(bundle_offsets)[candidate_indices]
        ],
        pa.array(keys, mask=np.arange(len(output_runs)) < len(first_indices)),
    ]
    return pa.record_batch(columns, [*DOCUMENT_KEY, "start", "end", "source", "key"])


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = WordSpans(texts)
    rows = offsets_to_parent_indices(
        counts_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    starts, sources, ends = (field.to_numpy() for field in spans.flatten().flatten())
    first_indices, starts, ends = merge_intervals(starts, ends, rows)
    rows = rows[first_indices]
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.text_offsets[1:] - 1] = False
    for start, end in zip(words.offsets[rows] + starts, words.offsets[rows] + ends):
        keep_mask[words.starts[start] : words.ends[end - 1]] = False
    deduped_texts = to_binary_array(
        words.data[keep_mask], counts_to_offsets(words.count_bytes(keep_mask))
    ).view(pa.string())
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    passages = to_struct_array(
        start=starts, end=ends, source_doc_id=sources[first_indices]
    )
    return to_struct_array(
        text=pc.if_else(texts.is_valid(), deduped_texts, None),
        n_words=words.counts,
        n_removed_words=segment_sums(ends - starts, offsets),
        passages=to_list_array(passages, offsets),
    )
