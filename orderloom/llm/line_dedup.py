"""Exact and near-duplicate line removal using only built-in Spark functions.

Two lines within ``k`` edits become equal when at most ``k`` characters are deleted from each
(Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007). The steps are:

1. Deduplicate identical lines, keeping the earliest. Aggregating avoids skew from frequent lines.
2. Skip lines that share no segment with another line, as they cannot have a near-duplicate.
3. Hash all deletion variants of the remaining lines and join on the hashes.
4. Verify the edit distance of each candidate pair and drop the later line.

Only hashes and positions are shuffled until the last step, which shuffles each text once.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.tables import (
    DOCUMENT_KEY,
    apply_decisions,
    semi_join_keys,
    select_key_and_text,
    store,
    texts_of,
    workspace,
)
from orderloom.operators.joins import lookup
from orderloom.session import Materializer, get_shuffle_partitions

# Variants are hashed in blocks of this many characters, so each rehashes one block, not the line.
_BLOCK_CHARS = 16


def dedup_lines(
    documents: DataFrame, max_edits: int = 1, min_chars: int = 10
) -> DataFrame:
    """Remove from ``text`` each line within ``max_edits`` character edits of an earlier line.

    Lines are split on ``\\n`` and ordered by ``doc_id``, then by position, so duplicates within a
    document are removed too. An earlier line counts as a match even if it is itself removed. Lines
    shorter than ``min_chars`` only match exactly, and blank lines are always kept. A line has about
    length^``max_edits`` variants, so values above 1 are only practical for short lines.

    Adds ``n_lines`` (the original non-blank line count) and ``n_removed_lines``. Null text stays
    null and has zero lines. Rows with the same id and text are treated as one document and are not
    deduplicated against each other. Different texts with the same id are ordered by their hash.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and below min_chars")
    with workspace() as materialize:
        distinct_lines = materialize(
            _find_first_occurrences(documents, max_edits, min_chars)
        )
        segments = distinct_lines.select("line_id", F.explode("segments").alias("key"))
        candidate_ids = materialize(
            _filter_shared_keys(segments, materialize).select("line_id")
        )
        candidates = materialize(
            semi_join_keys(
                distinct_lines.drop("segments"), F.col("line_id"), candidate_ids
            )
        )
        candidates = materialize(_join_line_text(candidates, documents))
        variants = materialize(
            _filter_shared_keys(
                _generate_deletion_variants(candidates, max_edits), materialize
            )
        )
        duplicate_ids = _verify_matches(
            _find_candidate_matches(variants, max_edits), candidates, max_edits
        )
        retained_lines = store(
            distinct_lines.join(duplicate_ids, "line_id", "left_anti")
            .select("place.*")
            .groupBy(*DOCUMENT_KEY)
            .agg(F.collect_list("line_no").alias("line_nos"))
        )
    return apply_decisions(
        documents, retained_lines, lambda decision: _remove_lines(decision["line_nos"])
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t\x0b\x0c\r")) == ""


def _find_first_occurrences(
    documents: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Deduplicate lines by 128-bit hash, returning ``line_id``, first ``place``, ``segments``."""
    segments = F.when(F.col("size") >= min_chars, F.array(*_segment_keys(max_edits)))
    return (
        select_key_and_text(documents)
        .select(
            *DOCUMENT_KEY, F.posexplode_outer(_split_lines()).alias("line_no", "line")
        )
        .filter(~_is_blank(F.col("line")))
        .withColumn("size", F.length("line"))
        .select(
            F.xxhash64("line").alias("hash"),
            F.xxhash64(F.lit(1), "line").alias("second_hash"),
            F.struct(*DOCUMENT_KEY, "line_no").alias("place"),
            segments.alias("segments"),
        )
        .groupBy("hash", "second_hash")
        .agg(F.min("place").alias("place"), F.first("segments").alias("segments"))
        .select(F.monotonically_increasing_id().alias("line_id"), "place", "segments")
    )


def _segment_keys(max_edits: int) -> Iterator[Column]:
    """Yield blocking keys such that any two lines within ``max_edits`` share at least one.

    If the longer line is split into ``max_edits + 1`` segments, at least one is unedited and occurs
    in the other line within the shift bounds given by Li et al., "Pass-Join" (2011).
    """
    n_segments = max_edits + 1
    for length_diff in range(n_segments):
        longer_length = F.col("size").cast("long") + length_diff
        for segment_idx in range(n_segments):
            start, end = (
                F.floor(longer_length * i / n_segments)
                for i in (segment_idx, segment_idx + 1)
            )
            for shift in range(-segment_idx, segment_idx + 1):
                if abs(length_diff + shift) <= max_edits - segment_idx:
                    segment = F.substr("line", start + shift + 1, end - start)
                    yield F.xxhash64(longer_length, F.lit(segment_idx), segment)


def _filter_shared_keys(df: DataFrame, materialize: Materializer) -> DataFrame:
    """Return rows whose ``key`` occurs in more than one line. Nearly all keys are unique."""
    key_flags = df.groupBy("key").agg(
        (F.min("line_id") < F.max("line_id")).alias("shared")
    )
    return semi_join_keys(
        df, F.col("key"), materialize(key_flags.filter("shared").select("key"))
    )


def _join_line_text(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    line_refs = candidates.select(
        "place.doc", "place.version", F.struct("line_id", "place").alias("at")
    )
    return (
        line_refs.groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list("at").alias("wanted"))
        .join(texts_of(documents, line_refs), DOCUMENT_KEY)
        .select(_split_lines().alias("lines"), "wanted")
        .select("lines", F.inline("wanted"))
        .select(
            "line_id", "place", F.get("lines", F.col("place.line_no")).alias("line")
        )
    )


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return a hash (``key``) for each way to delete up to ``max_edits`` characters from a line.

    ``gaps`` holds, for each deletion, the number of characters that precede it in the variant.
    """
    # Repartition explicitly: the input looks small to Spark but explodes to one row per character.
    base_variants = lines.repartition(
        get_shuffle_partitions(lines.sparkSession), "line_id"
    )
    base_variants = base_variants.withColumn("gaps", F.array().cast("array<int>"))
    block_hashes = F.transform(_split_into_blocks(F.col("line")), _block_hash)
    line_hash = F.aggregate(
        block_hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    variants = [
        base_variants.select("line_id", "place", line_hash.alias("key"), "gaps")
    ]
    for _ in range(max_edits):
        variants.append(_hash_deletions(base_variants))
        base_variants = _explode_deletion_positions(
            base_variants, F.lit(0), F.length("line")
        ).withColumn("line", F.overlay("line", F.lit(""), F.col("at") + 1, 1))
        base_variants = base_variants.drop("at")
    return reduce(DataFrame.unionByName, variants)


def _hash_deletions(base_variants: DataFrame) -> DataFrame:
    """Hash each variant formed by deleting one more character.

    Blocks before the deletion are unchanged, and those after it shift left by one character.
    """
    block_pairs = F.zip_with(
        _split_into_blocks(F.col("line")),
        _split_into_blocks(F.substr("line", F.lit(2))),
        lambda block, shifted: F.struct(block.alias("block"), shifted.alias("moved")),
    )
    blocks = base_variants.select(
        "line_id", "place", "gaps", F.posexplode(block_pairs).alias("number", "pair")
    )
    block = F.col("pair.block")
    shifted = F.coalesce("pair.moved", F.lit(""))
    block_idx, pos = F.col("number"), F.col("at")
    block_hash = _block_hash(block, block_idx)
    shifted_hash = _block_hash(shifted, block_idx)
    variant_window = Window.partitionBy("line_id", "gaps").orderBy("number")
    running_window = variant_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = variant_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    other_blocks_hash = (
        F.bit_xor(block_hash.bitwiseXOR(shifted_hash))
        .over(running_window)
        .bitwiseXOR(F.bit_xor(shifted_hash).over(full_window))
        .bitwiseXOR(block_hash)
    )
    edited_block = F.concat(F.left(block, pos), F.substr(shifted, pos + 1))
    key = F.col("others").bitwiseXOR(_block_hash(edited_block, block_idx))
    return _explode_deletion_positions(
        blocks.withColumn("others", other_blocks_hash),
        block_idx * _BLOCK_CHARS,
        F.length(block),
    ).select("line_id", "place", key.alias("key"), "gaps")


def _explode_deletion_positions(
    df: DataFrame, start: Column, count: Column
) -> DataFrame:
    """Explode to one row per deletion position ``at`` in ``[0, count)``.

    Deletions are applied left to right so that each combination is generated only once.
    """
    gap = start + F.col("at")
    return (
        df.withColumn("at", F.explode(F.sequence(F.lit(0), count - 1)))
        .filter(gap >= F.coalesce(F.array_max("gaps"), F.lit(0)))
        .withColumn("gaps", F.array_append("gaps", gap))
    )


def _split_into_blocks(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)


def _block_hash(block: Column, number: Column) -> Column:
    return F.when(block != "", F.xxhash64(number, block)).otherwise(0)


def _find_candidate_matches(variants: DataFrame, max_edits: int) -> DataFrame:
    """Pair each line with earlier lines that share one of its deletion variants.

    Deletions at the same gap in both lines count as one substitution; the rest count as one edit
    each. Lines are joined on every subset of deletions they could have in ``common``, keeping only
    the earliest line for each number of remaining deletions. This limits the join fan-out to
    ``max_edits + 1``, even if a long run of one character gives the same variant at every gap.
    """
    # Numbering the deletions within each gap turns the multiset of gaps into a set.
    edits = F.transform(
        "gaps", lambda gap, index: F.array(gap, index - F.array_position("gaps", gap))
    )
    variants = variants.withColumn("common", F.explode(_subset_hashes(edits))).select(
        "line_id",
        "place",
        "key",
        "gaps",
        "common.hash",
        F.expr("size(gaps) - common.size AS own"),
    )
    earliest = (
        variants.groupBy("key", "hash", "own")
        .agg(F.min(F.struct("place", "line_id", "gaps")).alias("other"))
        .drop("own")
    )
    gaps = F.concat("gaps", "other.gaps")
    return (
        lookup(variants, earliest, ["key", "hash"])
        .filter(F.col("other.place") < F.col("place"))
        .filter(F.col("own") + F.size("other.gaps") <= max_edits)
        .select(
            "line_id",
            F.col("other.line_id").alias("other_id"),
            F.struct(
                F.array_min(gaps).alias("start"),
                (F.array_max(gaps) + F.size("gaps")).alias("end"),
            ).alias("span"),
        )
        .dropDuplicates(["line_id", "other_id"])
    )


def _subset_hashes(elements: Column) -> Column:
    """Return the ``hash`` and ``size`` of each subset of a sorted array."""

    def expand_subsets(subsets: Column, element: Column) -> Column:
        def add_element(subset: Column) -> Column:
            extended_hash = F.xxhash64(subset["hash"], element).alias("hash")
            return F.struct(extended_hash, (subset["size"] + 1).alias("size"))

        return F.concat(subsets, F.transform(subsets, add_element))

    return F.aggregate(
        elements, F.expr("array(struct(0L AS hash, 0 AS size))"), expand_subsets
    )


def _verify_matches(matches: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``line_id`` of each confirmed near-duplicate.

    The two lines must be equal outside the edited span and within ``max_edits`` inside it.
    """
    other_lines = lines.selectExpr("line_id AS other_id", "line AS other")
    prefix_len = F.col("span.start")
    suffix_len = F.length("line") - F.col("span.end")

    def extract_span(col_name: str) -> Column:
        return F.substr(
            col_name, prefix_len + 1, F.length(col_name) - prefix_len - suffix_len
        )

    return (
        matches.join(lines.drop("place"), "line_id")
        .join(other_lines, "other_id")
        .filter(F.left("line", prefix_len) == F.left("other", prefix_len))
        .filter(F.right("line", suffix_len) == F.right("other", suffix_len))
        .filter(
            F.levenshtein(extract_span("line"), extract_span("other"), max_edits) >= 0
        )
        .select("line_id")
    )


def _remove_lines(retained_line_nos: Column) -> Column:
    retained_line_nos = F.coalesce(retained_line_nos, F.array().cast("array<int>"))

    def rebuild_text(lines: Column) -> Column:
        blank_line_nos = F.array_compact(
            F.transform(lines, lambda line, i: F.when(_is_blank(line), i))
        )
        retained_lines = F.transform(
            F.sort_array(F.concat(retained_line_nos, blank_line_nos)),
            lambda i: lines[i],
        )
        n_lines = F.coalesce(
            F.array_size(lines) - F.array_size(blank_line_nos), F.lit(0)
        )
        return F.struct(
            F.array_join(retained_lines, "\n").alias("text"),
            n_lines.cast("long").alias("n_lines"),
            (n_lines - F.size(retained_line_nos)).cast("long").alias("n_removed_lines"),
        )

    # Passing the lines as a lambda argument splits the text once, not once per line.
    return F.transform(F.array(_split_lines()), rebuild_text)[0]
