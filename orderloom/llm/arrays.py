"""NumPy helpers for hashing and for ragged arrays stored as flat values plus offsets."""

import numpy as np

# Constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int | np.ndarray = 0) -> np.ndarray:
    """Hash integers to uint64 with a bijective mixer. Each seed produces different hashes."""
    hashes = values.astype(np.uint64)
    hashes += np.multiply(np.asarray(seed + 1).astype(np.uint64), GOLDEN_GAMMA)
    hashes ^= hashes >> 30
    hashes *= _MIX_MULTIPLIER_1
    hashes ^= hashes >> 27
    hashes *= _MIX_MULTIPLIER_2
    hashes ^= hashes >> 31
    return hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array."""
    return np.diff(counts_to_offsets(values)[offsets])


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Batch consecutive segments into slices that exceed ``limit`` by at most one segment."""
    batch_starts = np.flatnonzero(
        changes(counts_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return list(map(slice, batch_starts, [*batch_starts[1:], len(sizes)]))


def interval_coverage(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Count the half-open intervals covering each position in ``range(length)``."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first is always true."""
    return np.concatenate(([True], values[1:] != values[:-1]))[: len(values)]


def repeated(values: np.ndarray) -> np.ndarray:
    """Return a mask marking every occurrence of a duplicated value."""
    order = np.argsort(values)
    duplicate_positions = np.flatnonzero(~changes(values[order]))
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_positions]] = mask[order[duplicate_positions - 1]] = True
    return mask
