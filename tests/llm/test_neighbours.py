"""Tests for vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from ordermill.llm import queries, segments
from ordermill.llm.dimension_scan import compute_adaptive_distances, split_column_blocks
from ordermill.llm.neighbours import VectorIndex
from tests.building import collect_sorted, table
from tests.llm.corpus import with_colliding_columns


def create_embeddings_df(spark, rows):
    return with_colliding_columns(
        table(spark, "vec_id long, embedding array<float>", rows)
    )


def check_and_compute_recall(neighbours_df, vectors, query_ids, k):
    """Assert that each query has ``k`` ranked neighbours with exact scores, and return recall@k."""
    results_by_query = {query_id: [] for query_id in query_ids}
    hits = 0
    for query_id, rank, vec_id, score in collect_sorted(
        neighbours_df, "query_id", "rank", "vec_id", "score"
    ):
        assert score == pytest.approx(
            vectors[query_id] @ vectors[vec_id], rel=1e-12, abs=1e-12
        )
        results_by_query[query_id].append((-score, vec_id))
        assert rank == len(results_by_query[query_id]) and vec_id != query_id
    for query_id, top_k in results_by_query.items():
        assert len(top_k) == k and top_k == sorted(set(top_k))
        ranking = np.argsort(-(vectors * vectors[query_id]).sum(axis=1), kind="stable")
        hits += len(
            set(ranking[ranking != query_id][:k]) & {vec_id for _, vec_id in top_k}
        )
    return hits / (k * len(results_by_query))


def test_adaptive_scan_prunes_distant_pairs_with_few_false_negatives():
    rng = np.random.default_rng(0)
    candidates = rng.normal(size=(2000, 128)) / math.sqrt(128)
    query_vectors = candidates[:200] + rng.normal(size=(200, 128)) / 30
    exact_distances = ((query_vectors[:, None] - candidates) ** 2).sum(axis=2)
    thresholds = exact_distances.min(axis=1) * 1.01
    distances = compute_adaptive_distances(
        split_column_blocks(query_vectors), split_column_blocks(candidates), thresholds
    )
    unpruned = np.isfinite(distances)
    assert distances[unpruned] == pytest.approx(exact_distances[unpruned], abs=1e-5)
    assert 196 <= unpruned.sum() == unpruned.diagonal().sum()

    # The whole distance is in the first block, so the pruning test overestimates the total.
    skewed_vector = np.eye(1, 128)
    origin = split_column_blocks(np.zeros((1, 128)))
    assert (
        compute_adaptive_distances(
            origin, split_column_blocks(skewed_vector), np.array([1.5])
        )
        == np.inf
    )


def test_recall_with_varying_norms_and_duplicate_vectors(spark, as_if_large):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 48))[rng.integers(30, size=6000)] + rng.normal(
        size=(6000, 48)
    )
    vectors = (
        (vectors * rng.uniform(0.5, 2, (6000, 1))).astype(np.float32).astype(np.float64)
    )
    vectors[::3] = vectors[np.linalg.norm(vectors, axis=1).argmax()]
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(embeddings_df, max_sample=2000)
    assert index.list_sizes.sum() == 6000
    assert index.segments.selectExpr("max(size(ids))").first()[0] < 1200

    result = index.search(embeddings_df.filter("vec_id % 20 = 0"), k=10, max_sample=200)
    recall = check_and_compute_recall(
        result.neighbours, vectors, range(0, 6000, 20), 10
    )
    assert recall >= 0.9
    assert result.recall == pytest.approx(recall, abs=0.05)
    assert result.probes < len(index.list_sizes)


def test_search_splits_hot_shards_and_preserves_double_precision(
    spark, as_if_large, monkeypatch
):
    # Force inverted lists to span several shards, each with several query batches.
    monkeypatch.setattr(segments, "capacity", lambda space: 8)
    monkeypatch.setattr(segments, "SEGMENTS_PER_SHELF", 3)
    vectors = np.random.default_rng(2).normal(size=(400, 8))
    embeddings_df = table(
        spark, "vec_id long, embedding array<double>", enumerate(vectors.tolist())
    )
    result = VectorIndex.build(embeddings_df).search(
        embeddings_df, k=5, target_recall=1.0, max_sample=500
    )
    assert check_and_compute_recall(result.neighbours, vectors, range(400), 5) == 1.0


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0]),
        (2, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    embeddings_df = create_embeddings_df(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    neighbours_df = (
        VectorIndex.build(embeddings_df)
        .search(embeddings_df.filter("vec_id NOT IN (2, 3)"))
        .neighbours
    )
    assert collect_sorted(neighbours_df) == [
        *[(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0), (1, 4, 4, -1.0)],
        *[(4, 1, 1, -1.0), (4, 2, 2, -2.0), (4, 3, 3, -2.0)],
    ]


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, vectors):
    embeddings_df = create_embeddings_df(spark, vectors)
    assert VectorIndex.build(embeddings_df).search(embeddings_df).neighbours.isEmpty()


def test_query_meets_target_recall(spark, medium_data):
    rows = collect_sorted(
        spark.read.parquet(f"{medium_data}/embeddings.parquet"), "vec_id", "embedding"
    )
    vectors = np.array([vector for _, vector in rows])
    result_df = queries.nearest_embeddings(spark, medium_data)
    assert (
        check_and_compute_recall(result_df, vectors, range(0, len(vectors), 20), 20)
        >= 0.9
    )
