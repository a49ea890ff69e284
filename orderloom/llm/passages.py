"""Task-level helpers for substring deduplication: finding, verifying and removing passages."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orderloom.llm.arrays import (
    changes,
    interval_coverage,
    mix64,
    counts_to_offsets,
    concat_ranges,
    slice_by_size,
)


@dataclass(frozen=True)
class PassageMatchRule:
    """Criteria for treating a *run* (a window of ``min_words`` words) as a duplicate of another.

    Their sets of ``shingle_words``-word shingles must have a Jaccard similarity of at least
    ``min_percent``. A run is a candidate if at least ``min_votes`` of its ``hash_functions``
    MinHash values occur in earlier documents. The defaults give 98% recall at the threshold and
    find all exact duplicates.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_percent: int = 80
    hash_functions: int = 6
    min_votes: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words <= self.min_words:
            raise ValueError("shingle_words must be from 1 to min_words")
        if (
            not 0 < self.min_votes <= self.hash_functions
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "min_votes must be from 1 to hash_functions, min_percent up to 100"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a run."""
        return self.min_words - self.shingle_words + 1

    @property
    def min_shared(self) -> int:
        """The minimum number of shingles a run must share with its source."""
        return -(-2 * self.width * self.min_percent // (100 + self.min_percent))


def join_intervals(
    first: np.ndarray, last: np.ndarray, sources: np.ndarray, min_votes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Intersect one text's matched windows across hash functions.

    Returns the vote count of each run, then the intervals to verify against each source: the index
    of a window that references the source, the first run, and the exclusive end of the runs.
    """
    votes = interval_coverage(first, last + 1, last.max() + 1)
    candidate_cumsum = counts_to_offsets(votes >= min_votes)
    candidate_idx = np.flatnonzero(candidate_cumsum[last + 1] > candidate_cumsum[first])
    window_idx, starts, ends = merge_intervals(
        first[candidate_idx], last[candidate_idx] + 1, sources[candidate_idx]
    )
    return votes, candidate_idx[window_idx], starts, ends


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals within each group.

    For each merged interval, returns the index of its first input interval, its start and its end.
    """
    order = np.lexsort((starts, groups))
    group_offsets = np.cumsum(changes(groups[order])) * (int(ends.max(initial=0)) + 1)
    max_ends = np.maximum.accumulate(ends[order] + group_offsets)
    is_first = starts[order] + group_offsets > np.append(-1, max_ends)[:-1]
    return (
        order[is_first],
        starts[order[is_first]],
        (max_ends - group_offsets)[np.roll(is_first, -1)],
    )


def window_fingerprints(shingles: np.ndarray, width: int) -> np.ndarray:
    """Return a rolling hash of each run's multiset of shingles."""
    prefix_sums = np.append(np.uint64(0), np.cumsum(mix64(shingles)))
    return (prefix_sums[width:] - prefix_sums[:-width]).view(np.int64)


def verify_runs(
    shingles: np.ndarray,
    starts: np.ndarray,
    source: np.ndarray,
    rule: PassageMatchRule,
    offsets: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices into ``starts`` of the runs that duplicate a run of ``source``.

    Also returns the positions of each such run's first and last shingle found in the source. A run
    is first checked for an exact match, then against the source run aligned with its first shared
    shingle. If neither matches, it is compared with every run of the source.

    Shingles are 32-bit hashes. To verify against many sources at once, pass the ``offsets`` of
    ``shingles`` and of ``source``: each segment is compared only with its corresponding segment.
    """
    width, min_percent = rule.width, rule.min_percent
    query_offsets, source_offsets = offsets or (
        counts_to_offsets([len(shingles)]),
        counts_to_offsets([len(source)]),
    )
    low = np.repeat(source_offsets[:-1], np.diff(query_offsets))
    high = np.repeat(source_offsets[1:], np.diff(query_offsets))
    index = np.sort(_pack_value_positions(source, np.arange(len(source))))
    slots = np.searchsorted(index, _pack_value_positions(shingles, low))
    positions = index.take(slots, mode="clip") - _pack_value_positions(shingles, 0)
    run_idx, first, last = _find_covered_windows(
        (low <= positions) & (positions < high), starts, rule
    )
    starts = starts[run_idx]
    low, high = low[starts], high[starts]

    # Salt each fingerprint with its source's offset so that it only matches within that source.
    n_runs = np.maximum(np.diff(source_offsets) - width + 1, 0)
    source_hashes = window_fingerprints(source, width)[
        concat_ranges(source_offsets[:-1], n_runs)
    ]
    source_hashes = np.sort(source_hashes + np.repeat(source_offsets[:-1], n_runs))
    query_hashes = window_fingerprints(shingles, width)[starts] + low
    is_similar = (
        source_hashes.take(np.searchsorted(source_hashes, query_hashes), mode="clip")
        == query_hashes
    )

    aligned_starts = (positions[first] - (first - starts)).clip(low, high - width)
    inexact_idx = np.flatnonzero(~is_similar)
    _, unique_idx, inverse = np.unique(
        query_hashes[inexact_idx], return_index=True, return_inverse=True
    )
    unique_idx = inexact_idx[unique_idx]
    for chunk_start in range(0, len(unique_idx), 4096):
        chunk = unique_idx[chunk_start : chunk_start + 4096]
        query_runs = sliding_window_view(shingles, width)[starts[chunk]]
        source_runs = sliding_window_view(source, width)[aligned_starts[chunk]]
        union_sizes = _count_distinct_per_row(np.hstack((query_runs, source_runs)))
        is_similar[chunk] = (
            100
            * (
                _count_distinct_per_row(query_runs)
                + _count_distinct_per_row(source_runs)
                - union_sizes
            )
            >= min_percent * union_sizes
        )
    if len(unmatched_idx := unique_idx[~is_similar[unique_idx]]):
        source_bounds = low[unmatched_idx], high[unmatched_idx]
        is_similar[unmatched_idx] = _has_similar_window(
            shingles, starts[unmatched_idx], index, *source_bounds, rule
        )
    is_similar[inexact_idx] = is_similar[unique_idx[inverse]]
    return run_idx[is_similar], first[is_similar], last[is_similar]


def choose_probes(
    frequencies: np.ndarray, is_removed: np.ndarray, rule: PassageMatchRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select rare shingles of a text as probes for finding further sources.

    A source must contain at least one probe to remove words not already marked in ``is_removed``.
    ``frequencies`` gives how common each shingle is, or 0 if no earlier document contains it. Each
    run's rarest shingles are selected until a source with all the others would remove nothing new.

    Returns the probe positions and, for each, the start and exclusive end of the range of runs that
    could remove more words if it matches.
    """
    is_hit = frequencies > 0
    retained_cumsum = counts_to_offsets(~is_removed)
    candidate_starts, first, last = _find_covered_windows(
        is_hit, np.arange(len(is_hit) - rule.width + 1), rule
    )
    starts = candidate_starts
    while (
        removes_more := retained_cumsum[last + rule.shingle_words]
        > retained_cumsum[first]
    ).any():
        _, span_starts, span_ends = merge_intervals(
            first, last + rule.shingle_words, np.zeros_like(first)
        )
        removes_more &= (span_ends - span_starts >= rule.min_words)[
            np.searchsorted(span_starts, first, "right") - 1
        ]
        if not removes_more.any():
            break
        remaining_freqs = sliding_window_view(
            np.where(is_hit, frequencies, np.inf), rule.width
        )
        for chunk in np.split(
            starts[removes_more], range(4096, removes_more.sum(), 4096)
        ):
            is_hit[chunk + remaining_freqs[chunk].argmin(axis=1)] = False
        run_idx, first, last = _find_covered_windows(is_hit, starts, rule)
        starts = starts[run_idx]
    # Runs that together form a minimum-length passage start at most this far apart.
    probes = np.flatnonzero((frequencies > 0) & ~is_hit)
    max_distance = 2 * rule.min_words
    low, high = np.searchsorted(
        candidate_starts, (probes - rule.width - max_distance, probes + max_distance)
    )
    return probes, candidate_starts[low], candidate_starts[high - 1] + 1


def _find_covered_windows(
    is_hit: np.ndarray, starts: np.ndarray, rule: PassageMatchRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index into ``starts``, first hit and last hit of each run with enough hits."""
    hits = np.flatnonzero(is_hit)
    hit_cumsum = counts_to_offsets(is_hit)
    run_idx = np.flatnonzero(
        hit_cumsum[starts + rule.width] - hit_cumsum[starts] >= rule.min_shared
    )
    return (
        run_idx,
        hits[hit_cumsum[starts[run_idx]]],
        hits[hit_cumsum[starts[run_idx] + rule.width] - 1],
    )


def _pack_value_positions(
    values: np.ndarray, positions: np.ndarray | int
) -> np.ndarray:
    """Pack 32-bit values and positions into 64-bit keys that sort by value, then by position."""
    return values.astype(np.int64) << 32 | positions


def _has_similar_window(
    shingles: np.ndarray,
    starts: np.ndarray,
    index: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    rule: PassageMatchRule,
) -> np.ndarray:
    """Return whether each run at ``starts`` has a similar run in ``index`` in ``[low, high)``."""
    width, min_percent = rule.width, rule.min_percent
    positions = index & (2**32 - 1)
    # Count only a shingle's first occurrence in each run, so that repeats are not double-counted.
    prev_positions = np.where(changes(index >> 32), -1, np.roll(positions, 1))
    span_starts = np.maximum(prev_positions, positions - width) + 1
    span_ends = positions + 1
    source_sizes = interval_coverage(span_starts, span_ends, len(index))

    is_similar = np.zeros(len(starts), bool)
    for chunk in slice_by_size(high - low, 2**17):
        query = np.sort(sliding_window_view(shingles, width)[starts[chunk]])
        is_distinct = np.insert(query[:, 1:] != query[:, :-1], 0, True, axis=1)
        query, query_sizes, rows = (
            query[is_distinct],
            is_distinct.sum(axis=1),
            is_distinct.nonzero()[0],
        )
        first, end = (
            np.searchsorted(index, _pack_value_positions(query, bound[chunk][rows]))
            for bound in (low, high)
        )
        hits, rows = concat_ranges(first, end - first), np.repeat(rows, end - first)
        limits = low[chunk][rows], high[chunk][rows] - width + 1
        # Offset each run into its own range of positions, so one sort orders all sweep-line events.
        run_offsets = (counts_to_offsets(high[chunk] - low[chunk])[:-1] - low[chunk])[
            rows
        ]
        start_events, end_events = (
            2 * (bound[hits].clip(*limits) + run_offsets)
            for bound in (span_starts, span_ends)
        )
        # The number of shared shingles changes only at start (odd) and end (even) events.
        events = np.sort(
            np.append(start_events + 1, end_events).astype(np.uint32)
        ).astype(np.int64)
        n_shared = np.cumsum(2 * (events & 1) - 1)
        events = events >> 1
        candidate_idx = np.flatnonzero(
            100 * n_shared >= np.repeat(min_percent * query_sizes[rows], 2)
        )
        lengths = events[candidate_idx + 1] - events[candidate_idx]
        source_starts = concat_ranges(
            events[candidate_idx] - run_offsets[candidate_idx // 2], lengths
        )
        rows, n_shared = np.repeat(rows[candidate_idx // 2], lengths), np.repeat(
            n_shared[candidate_idx], lengths
        )
        union_sizes = query_sizes[rows] + source_sizes[source_starts] - n_shared
        is_similar[chunk][rows[100 * n_shared >= min_percent * union_sizes]] = True
    return is_similar


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    return 1 + np.count_nonzero(np.diff(np.sort(rows)), axis=1)
