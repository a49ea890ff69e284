"""Compact windows: one record for all subsequences of a text that share a min-hash.

In the Cartesian tree over a text's token hashes, each node is the minimum of a range, and so the
min-hash of every subsequence of that range that includes it (Peng, Wang and Deng, "Near-Duplicate
Sequence Search at Scale for Large Language Model Memorization Evaluation", 2023). Only nodes that
span at least ``width`` tokens are needed, and a text of ``n`` tokens has about ``2n / width``.
"""

from typing import NamedTuple

import numpy as np

from orderloom.llm.arrays import changes, mix64


class Windows(NamedTuple):
    """Compact windows stored as parallel arrays.

    In ``text``, all spans of ``width`` tokens that start between ``first`` and ``last`` (inclusive)
    share the min-hash ``key``.
    """

    text: np.ndarray
    key: np.ndarray
    first: np.ndarray
    last: np.ndarray


def compact_windows(
    tokens: np.ndarray, offsets: np.ndarray, width: int, seed: int
) -> Windows:
    """Compute windows for each text ``tokens[offsets[i]:offsets[i + 1]]`` with one hash seed."""
    multiplier = mix64(np.array([seed])) | 1
    hashes = (tokens * multiplier >> 32).astype(np.uint32) | 1
    # Zero sentinels are smaller than any hash, so no range crosses a text boundary.
    left, centre, right = find_wide_nodes(np.insert(hashes, offsets, 0), width)
    starts = offsets + np.arange(1, len(offsets) + 1)
    text = np.searchsorted(starts, centre, "right") - 1
    key = mix64(tokens[centre - text - 1], seed).view(np.int64)
    first = np.maximum(left, centre - width + 1)
    last = np.minimum(centre, right - width + 1)
    # Merge contiguous windows with the same key so a token repeated within a span counts only once.
    is_start = changes(key)
    is_start[1:] |= first[1:] > last[:-1] + 1
    text = text[is_start]
    is_end = np.roll(is_start, -1)
    return Windows(
        text, key[is_start], first[is_start] - starts[text], last[is_end] - starts[text]
    )


def find_wide_nodes(
    hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (left, centre, right) for Cartesian tree nodes spanning at least ``width`` positions.

    ``hashes`` must start and end with zero; zeros are sentinels and are not returned as nodes.
    Ancestors of a wide node are also wide, so the top of the tree can be built from the wide nodes
    alone: each node's range is bounded by the nearest smaller node on either side.
    """
    window_minima = _sliding_window_reduce(np.minimum, np.pad(hashes, width - 1), width)
    positions = np.flatnonzero(
        _sliding_window_reduce(np.maximum, window_minima, width) == hashes
    )
    values = hashes[positions]
    left = positions[_previous_smaller_indices(values)] + 1
    right = positions[::-1][_previous_smaller_indices(values[::-1])][::-1] - 1
    is_node = values > 0
    return left[is_node], positions[is_node], right[is_node]


def _sliding_window_reduce(
    reducer: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Find the index of each non-zero value's previous smaller value, using pointer jumping."""
    pointers = np.arange(len(values)) - 1
    pending = np.flatnonzero(values)
    while len(pending := pending[values[pointers[pending]] >= values[pending]]):
        pointers[pending] = pointers[pointers[pending]]
    return pointers
