"""The inverted multi-index of Babenko and Lempitsky (2012), for unit vectors.

Each half of a vector is quantised by its own codebook, and the two codes identify a grid cell. A
search visits cells in order of increasing distance.
"""

from dataclasses import dataclass

import numpy as np

_KMEANS_STEPS = 12


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, rescaling first to avoid overflow."""
    vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of equal size. Cell ``i * size + j`` pairs their centroids ``i`` and ``j``."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, size: int) -> "MultiIndex":
        """Fit ``size`` k-means centroids to each half of the vectors in a shuffled ``sample``."""
        return cls(
            tuple(_kmeans(half, size) for half in np.array_split(sample, 2, axis=1))
        )

    @property
    def size(self) -> int:
        """The number of centroids in each codebook."""
        return len(self.codebooks[0])

    def nearest_cells(self, vectors: np.ndarray, depth: int) -> np.ndarray:
        """Return each vector's ``depth`` nearest cells, nearest first, by multi-sequence traversal.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row.
        Each step visits the nearest frontier cell and advances that row's frontier by one column.
        """
        depth = min(depth, self.size**2)
        row_dists, col_dists = self._distances(vectors)
        row_codes, col_codes = (
            np.argsort(dists, kind="stable")[:, :depth]
            for dists in (row_dists, col_dists)
        )
        row_dists = np.take_along_axis(row_dists, row_codes, axis=1)
        col_dists = np.take_along_axis(col_dists, col_codes, axis=1)
        col_dists = np.pad(col_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        vector_idx = np.arange(len(vectors))
        frontier = np.zeros_like(row_codes)
        frontier_dists = row_dists + col_dists[:, :1]
        cells = np.empty((len(vectors), depth), np.int64)
        for step in range(depth):
            row = frontier_dists[:, : step + 1].argmin(axis=1)
            col = frontier[vector_idx, row]
            cells[:, step] = (
                row_codes[vector_idx, row] * self.size + col_codes[vector_idx, col]
            )
            frontier[vector_idx, row] = col + 1
            frontier_dists[vector_idx, row] = (
                row_dists[vector_idx, row] + col_dists[vector_idx, col + 1]
            )
        return cells

    def depths_to(self, vector: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return how many cells a search from ``vector`` must visit to reach each of ``cells``."""
        (row_dists,), (col_dists,) = self._distances(vector[None])
        cell_dists = (
            row_dists[cells // self.size] + col_dists[cells % self.size] + 1e-12
        )
        return np.searchsorted(
            np.sort(col_dists), cell_dists[:, None] - row_dists, "right"
        ).sum(axis=1)

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the distances from each half of the vectors to its codebook's centroids.

        Vectors are truncated or zero-padded to the training dimension, for indexing only.
        """
        split_points = np.cumsum([codebook.shape[1] for codebook in self.codebooks])
        vectors = np.pad(
            vectors, ((0, 0), (0, max(split_points[-1] - vectors.shape[1], 0)))
        )
        return list(
            map(_distances, np.split(vectors, split_points, axis=1), self.codebooks)
        )


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which doesn't affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = points[:n_clusters].copy()
    chunks = np.array_split(points, len(points) // 1024 + 1)
    for _ in range(_KMEANS_STEPS):
        labels = np.concatenate(
            [_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=n_clusters)
        np.add.at(sums, labels, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
