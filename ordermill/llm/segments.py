"""Storage format and per-task search routines for the vector index.

A *segment* is a bounded chunk of one inverted list, storing both the original vectors and their
rotated form in column blocks. A *shelf* is a bounded group of consecutive segments. A *query batch*
is a bounded group of queries routed to one shelf, each with a minimum candidate score (``floor``).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.llm.arrays import top_k_per_group, parent_indices
from ordermill.llm.dimension_scan import (
    TOLERANCE,
    compute_adaptive_distances,
    split_column_blocks,
)
from ordermill.llm.vector_space import VectorSpace

SEGMENT_SCHEMA = (
    "list long, part long, ids array<long>, vectors binary, blocks array<binary>"
)
MATCH_SCHEMA = (
    StructType()
    .add("query_id", "long")
    .add("vec_id", "long")
    .add("score", "double")
    .add("list", "long")
)
SEGMENTS_PER_SHELF = 32
_VALUES_PER_ROW, _MOST_VECTORS = 1 << 16, 1024
_WARMUP_ROWS_PER_NEIGHBOUR = 4
_QUERIES_PER_BATCH = 512
_PENDING_ROWS_PER_NEIGHBOUR = 4
_EMPTY_MATCHES = to_arrow_schema(MATCH_SCHEMA).empty_table()


class Vectors(NamedTuple):
    """The ids and original vectors of a segment or a query batch."""

    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, space: VectorSpace, rows: pa.Table | pa.RecordBatch) -> Vectors:
        """Build from rows with ``id`` and ``vector`` columns."""
        return cls(rows["id"].to_numpy(), space.matrix(rows["vector"]))

    @classmethod
    def unpack(cls, space: VectorSpace, segment: pa.StructScalar) -> Vectors:
        """Deserialize a segment, inferring the float precision from its byte length."""
        ids = segment["ids"].values.to_numpy()
        data = segment["vectors"].as_py()
        values = np.frombuffer(data, f"f{len(data) // (len(ids) * space.dimensions)}")
        return cls(ids, values.astype(np.float64).reshape(len(ids), -1))

    def packed(self) -> dict[str, list]:
        """Serialize to the columns of one segment, using float32 if the cast is lossless."""
        with np.errstate(over="ignore"):
            downcast = self.vectors.astype(np.float32)
        lossless = downcast if np.array_equal(downcast, self.vectors) else self.vectors
        return {"ids": [self.ids], "vectors": [lossless.tobytes()]}


def capacity(space: VectorSpace) -> int:
    """Return the target number of vectors per segment."""
    return min(max(_VALUES_PER_ROW // space.dimensions, 1), _MOST_VECTORS)


def pack_segment(space: VectorSpace, rows: pa.Table) -> pa.Table:
    """Serialize the rows of one ``list`` and ``part`` into a segment."""
    segment_vectors = Vectors.of(space, rows)
    blocks = [
        block.tobytes()
        for block in split_column_blocks(
            space.rotate_candidates(segment_vectors.vectors)
        )
    ]
    segment_key = {name: rows[name][:1] for name in ("list", "part")}
    return pa.table({**segment_key, **segment_vectors.packed(), "blocks": [blocks]})


def scan(
    space: VectorSpace, k: int, query_batch: pa.Table, segments: pa.Table
) -> pa.Table:
    """Return each query's top ``k`` in ``segments`` that are in its ``lists`` and meet its ``floor``."""
    matches = _EMPTY_MATCHES
    for new_matches in (
        _scan_segments(space, k, query_batch, segments) if len(query_batch) else ()
    ):
        matches = pa.concat_tables([matches, pa.table(new_matches)])
        if len(matches) > _PENDING_ROWS_PER_NEIGHBOUR * k * len(query_batch):
            matches = _top_k_per_query(matches, k)
    return _top_k_per_query(matches, k)


def compare_all(
    space: VectorSpace, queries: Vectors, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` matches in every segment using brute-force search."""
    for segment in (row for batch in batches for row in batch.to_struct_array()):
        candidates = Vectors.unpack(space, segment)
        distances = -queries.vectors @ candidates.vectors.T
        yield _rerank_exact(queries, candidates, distances, k, segment["list"].as_py())


def _scan_segments(
    space: VectorSpace, k: int, query_batch: pa.Table, segments: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Run the adaptive scan on each segment for the queries that probe its inverted list."""
    all_queries = Vectors.of(space, query_batch)
    probe_lists = query_batch["lists"].combine_chunks()
    query_blocks = split_column_blocks(space.rotate_queries(all_queries.vectors))
    query_indices = parent_indices(probe_lists.value_lengths().to_numpy())
    probed_list_ids = probe_lists.flatten().to_numpy()
    min_scores = query_batch["floor"].to_numpy()
    for segment in segments.to_struct_array():
        list_id, candidates = segment["list"].as_py(), Vectors.unpack(space, segment)
        candidate_blocks = [
            np.frombuffer(block, np.float32).reshape(len(candidates.ids), -1)
            for block in segment["blocks"].as_py()
        ]
        probing_rows = query_indices[probed_list_ids == list_id]
        for start in range(0, len(probing_rows), _QUERIES_PER_BATCH):
            rows = probing_rows[start : start + _QUERIES_PER_BATCH]
            queries = Vectors(all_queries.ids[rows], all_queries.vectors[rows])
            thresholds = np.maximum(
                min_scores[rows], _initial_score_thresholds(queries, candidates, k)
            )
            max_distances = space.squared_distances(queries.vectors, thresholds)
            distances = compute_adaptive_distances(
                [block[rows] for block in query_blocks], candidate_blocks, max_distances
            )
            yield _rerank_exact(queries, candidates, distances, k, list_id)


def _top_k_per_query(matches: pa.Table, k: int) -> pa.Table:
    keys = (matches[name].to_numpy() for name in ("query_id", "score", "vec_id"))
    return matches.take(top_k_per_group(*keys, k))


def _initial_score_thresholds(
    queries: Vectors, candidates: Vectors, k: int
) -> np.ndarray:
    """Return each query's k-th best score among the first few candidates, to seed pruning."""
    warmup_rows = slice(_WARMUP_ROWS_PER_NEIGHBOUR * k)
    scores = queries.vectors @ candidates.vectors[warmup_rows].T
    scores[queries.ids[:, None] == candidates.ids[warmup_rows]] = -np.inf
    return np.sort(np.pad(scores, ((0, 0), (k, 0)), constant_values=-np.inf))[:, -k]


def _rerank_exact(
    queries: Vectors, candidates: Vectors, distances: np.ndarray, k: int, list_id: int
) -> pa.RecordBatch:
    """Shortlist candidates by distance, score them exactly and keep each query's top ``k``."""
    distances[queries.ids[:, None] == candidates.ids] = np.inf
    kth_index = min(k, len(candidates.ids)) - 1
    max_distances = (
        np.partition(distances, kth_index, axis=1)[:, kth_index, None] + TOLERANCE
    )
    query_indices, candidate_indices = np.nonzero(
        (distances <= max_distances) & (distances < np.inf)
    )
    # Sum in dimension order so that identical vectors always get identical floating-point scores.
    scores = np.zeros(len(query_indices))
    for query_dim, candidate_dim in zip(queries.vectors.T, candidates.vectors.T):
        scores += query_dim[query_indices] * candidate_dim[candidate_indices]
    top_k = top_k_per_group(query_indices, scores, candidates.ids[candidate_indices], k)
    return pa.record_batch(
        {
            "query_id": queries.ids[query_indices[top_k]],
            "vec_id": candidates.ids[candidate_indices[top_k]],
            "score": scores[top_k],
            "list": np.full(len(top_k), list_id),
        }
    )
