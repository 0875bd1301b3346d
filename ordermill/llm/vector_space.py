"""The rotation and inverted-list centroids of a vector index.

Maximum inner product search reduces to nearest-neighbour search if candidates are scaled into the
unit ball and mapped onto the sphere with an extra coordinate, while queries are normalised
(Bachrach et al., 2014). A random rotation then spreads each distance evenly over the dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_K_MEANS_STEPS = 8
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class VectorSpace:
    """A vector transform and its list centroids. ``max_norm`` is the largest candidate norm."""

    max_norm: float
    rotation: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: pa.Array,
        dimensions: int,
        max_norm: float,
        max_lists: int,
        seed: int,
    ) -> VectorSpace:
        """Draw a random rotation and fit up to ``max_lists`` k-means centroids.

        ``sample`` must already be shuffled.
        """
        gaussian = np.random.default_rng(seed).standard_normal(
            (dimensions + 1, dimensions + 1)
        )
        space = cls(max_norm, np.linalg.qr(gaussian).Q, np.zeros((1, dimensions + 1)))
        points = space.rotate_candidates(space.matrix(sample))
        centroids = points[:max_lists]
        for _ in range(_K_MEANS_STEPS if len(points) else 0):
            list_ids = replace(space, centres=centroids).nearest_list(points)
            sums = np.zeros_like(centroids)
            sizes = np.bincount(list_ids, minlength=len(centroids))
            np.add.at(sums, list_ids, points)
            centroids = sums[sizes > 0] / sizes[sizes > 0, None]
            space = replace(space, centres=centroids)
        return space

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return len(self.rotation) - 1

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert vectors to matrix rows, truncated or zero-padded to ``dimensions``."""
        vectors = pc.list_slice(
            vectors, 0, self.dimensions, return_fixed_size_list=True
        )
        values = pc.list_flatten(vectors).fill_null(0).to_numpy()
        return values.astype(np.float64).reshape(-1, self.dimensions)

    def rotate_candidates(self, vectors: np.ndarray) -> np.ndarray:
        """Map candidates onto the unit sphere and rotate them."""
        scaled = vectors / self.max_norm
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return np.column_stack([scaled, extra_coord]) @ self.rotation

    def rotate_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise queries to unit length and rotate them."""
        return vectors / _norms(vectors)[:, None] @ self.rotation[:-1]

    def squared_distances(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Convert each query's inner product score to a squared distance in the rotated space."""
        return 2 - 2 * scores / (_norms(queries) * self.max_norm)

    def nearest_list(self, points: np.ndarray) -> np.ndarray:
        """Assign each rotated point to the list with the nearest centroid."""
        batches = np.split(points, range(_ROWS_PER_BATCH, len(points), _ROWS_PER_BATCH))
        return np.concatenate(
            [self._remoteness(batch).argmin(axis=1) for batch in batches]
        )

    def lists_by_nearness(self, queries: np.ndarray) -> np.ndarray:
        """Rank all lists by ascending centroid distance for each untransformed query."""
        return np.argsort(
            self._remoteness(self.rotate_queries(queries)), axis=1, kind="stable"
        )

    def _remoteness(self, points: np.ndarray) -> np.ndarray:
        return (self.centres**2).sum(axis=1) - 2 * points @ self.centres.T


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.linalg.norm(vectors, axis=1), 1e-150)
