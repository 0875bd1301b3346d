"""Compute distances between rotated vectors, with early pruning based on partial distances.

After a random rotation, the first ``m`` of ``d`` dimensions account for about ``m / d`` of any
squared distance. A pair is pruned when its partial distance rejects the hypothesis that it is
within the query's threshold (Gao and Long, "High-dimensional approximate nearest neighbor search:
with reliable and efficient distance comparison operations", 2023).
"""

from __future__ import annotations

import numpy as np

# Exceeds the float32 rounding error of a squared distance between unit vectors.
TOLERANCE = 1e-4
_LEAST_BLOCK_WIDTH, _MOST_BLOCKS = 16, 16
# The probability of incorrectly pruning a pair decays exponentially with the square of this value.
_CONFIDENCE = 2.1
# A full matrix product is cheaper than gathering more than this fraction of the pairs.
_GATHER_BELOW = 1 / 16


def split_column_blocks(vectors: np.ndarray) -> list[np.ndarray]:
    """Split rotated vectors into consecutive column blocks, each contiguous in memory."""
    n_blocks = min(max(vectors.shape[1] // _LEAST_BLOCK_WIDTH, 1), _MOST_BLOCKS)
    return [
        block.astype(np.float32, "C")
        for block in np.array_split(vectors, n_blocks, axis=1)
    ]


def compute_adaptive_distances(
    queries: list[np.ndarray], candidates: list[np.ndarray], thresholds: np.ndarray
) -> np.ndarray:
    """Return the squared distance for each query-candidate pair, or infinity if it was pruned.

    Args:
        queries, candidates: Column blocks from ``split_column_blocks``.
        thresholds: Per-query squared distance above which a candidate can be pruned.
    """
    cumulative_dims = np.cumsum([block.shape[1] for block in queries])
    ratios = np.minimum(
        cumulative_dims
        / cumulative_dims[-1]
        * (1 + _CONFIDENCE / np.sqrt(cumulative_dims)) ** 2,
        1,
    )
    block_iter = zip(
        queries,
        candidates,
        (np.outer(ratios, thresholds) + TOLERANCE).astype(np.float32),
    )

    distances = np.zeros((len(thresholds), len(candidates[0])), np.float32)
    active_mask = np.ones(distances.shape, bool)
    for query_block, candidate_block, bounds in block_iter:
        distances += (
            _squared_norms(query_block)[:, None]
            + _squared_norms(candidate_block)
            - 2 * query_block @ candidate_block.T
        )
        active_mask &= distances <= bounds[:, None]
        if np.count_nonzero(active_mask) < _GATHER_BELOW * active_mask.size:
            break

    query_idx, candidate_idx = np.nonzero(active_mask)
    partial_distances = distances[active_mask]
    for query_block, candidate_block, bounds in block_iter:
        partial_distances += _squared_norms(
            query_block[query_idx] - candidate_block[candidate_idx]
        )
        in_bounds = partial_distances <= bounds[query_idx]
        query_idx = query_idx[in_bounds]
        candidate_idx = candidate_idx[in_bounds]
        partial_distances = partial_distances[in_bounds]
    distances.fill(np.inf)
    distances[query_idx, candidate_idx] = partial_distances
    return distances


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
