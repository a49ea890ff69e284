"""Signature tree for set similarity joins that prunes groups of sets before comparing pairs."""

from dataclasses import dataclass

import numpy as np

from orderloom.llm.arrays import offsets_to_parent_indices

FANOUT = 4
# Maximum number of 64-bit bitmap words compared per chunk.
_CHUNK_WORDS = 1 << 20


def build_shared_token_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a bitmap for each set, with one bit per token that occurs in two or more sets."""
    _, token_ids, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    token_mask = is_shared[token_ids]
    bits = (np.cumsum(is_shared) - 1)[token_ids[token_mask]].astype(np.uint64)
    bitmaps = np.zeros((len(offsets) - 1, is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitmaps,
        (offsets_to_parent_indices(offsets)[token_mask], bits >> 6),
        np.uint64(1) << (bits & 63),
    )
    return bitmaps


def common_bits(
    left: np.ndarray, a: np.ndarray, right: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Count the set bits shared by each pair of bitmaps ``left[a[i]]`` and ``right[b[i]]``."""
    counts = np.empty(len(a), np.int64)
    chunk_size = max(_CHUNK_WORDS // left.shape[1], 1)
    for start in range(0, len(a), chunk_size):
        chunk = slice(start, start + chunk_size)
        counts[chunk] = np.bitwise_count(left[a[chunk]] & right[b[chunk]]).sum(axis=1)
    return counts


@dataclass(frozen=True)
class _Level:
    """One tree level. Each node stores the OR of its sets' bitmaps and their min and max sizes."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Level":
        group_starts = np.arange(0, len(self.bitmaps), FANOUT)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
        )


class SignatureTree:
    """Index over the sets ``bitmaps[members]``. ``sizes`` includes tokens that are not shared."""

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray, members: np.ndarray):
        # The lowest set bit acts as a MinHash, so sorting by it groups similar sets under one node.
        member_bitmaps = bitmaps[members]
        first_word_indices = (member_bitmaps != 0).argmax(axis=1)
        words = member_bitmaps[np.arange(len(member_bitmaps)), first_word_indices]
        self.members = members[
            np.lexsort((sizes[members], words & -words, first_word_indices))
        ]
        self._levels = [
            _Level(bitmaps[self.members], sizes[self.members], sizes[self.members])
        ]
        while len(self._levels[-1].bitmaps) > FANOUT:
            self._levels.append(self._levels[-1].parents())

    def join(
        self, other: "SignatureTree", percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct member pairs with a Jaccard similarity of at least ``percent``.

        Traverses both trees together, pruning a node pair when the upper bound on its overlap,
        derived from the bitmaps and set sizes, is too low. The bound is exact at the leaves.
        """
        a = b = np.zeros(1, np.int64)
        left_child, right_child = np.divmod(np.arange(FANOUT**2), FANOUT)
        for height in reversed(range(max(len(self._levels), len(other._levels)))):
            left = self._level(height)
            right = other._level(height)
            a = (a[:, None] * FANOUT + left_child).ravel()
            b = (b[:, None] * FANOUT + right_child).ravel()
            is_valid = (a < len(left.bitmaps)) & (b < len(right.bitmaps))
            if other is self:
                is_valid &= a <= b if height else a < b
            a, b = a[is_valid], b[is_valid]
            overlap = np.minimum(left.largest[a], right.largest[b])
            overlap = np.minimum(
                overlap, common_bits(left.bitmaps, a, right.bitmaps, b)
            )
            sizes = np.maximum(left.smallest[a], overlap) + np.maximum(
                right.smallest[b], overlap
            )
            is_candidate = 100 * overlap >= percent * (sizes - overlap)
            a, b = a[is_candidate], b[is_candidate]
        return self.members[a], other.members[b]

    def _level(self, height: int) -> _Level:
        while len(self._levels) <= height:
            self._levels.append(self._levels[-1].parents())
        return self._levels[height]
