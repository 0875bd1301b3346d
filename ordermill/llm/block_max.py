"""Exact nearest-neighbour search over sparse non-negative vectors using a block-max inverted index.

The indexed vectors are split into blocks, and each term stores its postings and maximum weight
per block (Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011). These
maxima give an upper bound on a query's score in each block. Blocks are scanned in descending order
of that bound, stopping at the first one that cannot reach the query's k-th best score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ordermill.llm.arrays import (
    SparseRows,
    lengths_to_offsets,
    slice_by_cost,
    parent_indices,
    spans,
)

_POSTINGS_PER_BATCH = 1 << 21


class Neighbours(NamedTuple):
    """Search results with one row per query, nearest first. Unfilled slots have similarity 0."""

    number: np.ndarray
    similarity: np.ndarray


class BlockMaxIndex:
    """An inverted index of ``vectors`` with ``width`` terms. Vectors are identified by row index."""

    def __init__(self, vectors: SparseRows, width: int, block_size: int = 128) -> None:
        self._width, self._block_size = width, block_size
        self._numbers = _order_by_top_term(vectors)
        vectors = vectors[self._numbers]
        num_blocks = -(-len(vectors) // block_size)
        block, lane = np.divmod(
            parent_indices(vectors.lengths).astype(np.int64), block_size
        )
        posting_list_ids = block * width + vectors.columns
        order = np.argsort(posting_list_ids, kind="stable")
        self._lanes = lane[order].astype(np.int32)
        self._weights = vectors.values[order]
        self._bounds = lengths_to_offsets(
            np.bincount(posting_list_ids, minlength=num_blocks * width)
        )
        self._maxima = np.zeros((num_blocks, width))
        np.maximum.at(self._maxima, (block, vectors.columns), vectors.values)
        self._numbers = np.resize(self._numbers, (num_blocks, block_size))

    def search(self, queries: SparseRows, k: int) -> Neighbours:
        """Find each query's ``k`` largest positive inner products. Ties go to lower row indices."""
        results = Neighbours(
            np.full((len(queries), k), -1), np.zeros((len(queries), k))
        )
        for batch in slice_by_cost(
            (queries.lengths + 1) * self._block_size, _POSTINGS_PER_BATCH
        ):
            self._search(
                queries[batch],
                Neighbours(results.number[batch], results.similarity[batch]),
            )
        return results

    def _search(self, queries: SparseRows, results: Neighbours) -> None:
        upper_bounds = queries.dot(self._maxima)
        active = np.arange(len(queries))
        for next_blocks in np.argsort(-upper_bounds, axis=1).T:
            upper_bound = upper_bounds[active, next_blocks[active]]
            active = active[
                (upper_bound > 0) & (upper_bound >= results.similarity[active, -1])
            ]
            if not len(active):
                return
            blocks = next_blocks[active]
            candidate_ids = np.hstack([results.number[active], self._numbers[blocks]])
            scores = np.hstack(
                [results.similarity[active], self._scores(queries[active], blocks)]
            )
            top_k = np.lexsort((candidate_ids, -scores))[:, : results.number.shape[1]]
            results.number[active] = np.take_along_axis(candidate_ids, top_k, axis=1)
            results.similarity[active] = np.take_along_axis(scores, top_k, axis=1)

    def _scores(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Compute the inner products of each query with all vectors in its corresponding block."""
        query_ids = parent_indices(queries.lengths)
        posting_list_ids = blocks[query_ids] * self._width + queries.columns
        lengths = self._bounds[posting_list_ids + 1] - self._bounds[posting_list_ids]
        postings = spans(self._bounds[posting_list_ids], lengths)
        score_indices = (
            np.repeat(query_ids, lengths) * self._block_size + self._lanes[postings]
        )
        products = np.repeat(queries.values, lengths) * self._weights[postings]
        scores = np.bincount(score_indices, products, len(queries) * self._block_size)
        return scores.reshape(len(queries), self._block_size)


def _order_by_top_term(vectors: SparseRows) -> np.ndarray:
    """Sort non-empty row indices by top term to group similar vectors and tighten block bounds."""
    non_empty = np.flatnonzero(vectors.lengths)
    in_all_rows = np.bincount(vectors.columns)[vectors.columns] == len(non_empty)
    by_weight = np.lexsort(
        (-vectors.values, in_all_rows, parent_indices(vectors.lengths))
    )
    top_terms = vectors.columns[
        by_weight[lengths_to_offsets(vectors.lengths)[non_empty]]
    ]
    return non_empty[np.argsort(top_terms, kind="stable")]
