"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ordermill.llm import queries
from ordermill.llm.bit_slices import find_hamming_pairs
from ordermill.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.building import collect_sorted, table
from tests.llm.corpus import (
    ascii_lower,
    make_documents,
    sorted_rows,
    edge_case_rows,
    random_text,
    split_words,
)


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42)
        for i in shingle_starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def is_within_hamming_distance(left, right, radius=4):
    return ((left ^ right) % 2**64).bit_count() <= radius


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if is_within_hamming_distance(*pair)
        ),
    )
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = (
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in components[fingerprint]
        )
        yield doc_id, fingerprint, min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )


def generate_clustered_values(seed, count, bits=64):
    """Generate fingerprints by random walk, so many pairs fall near a small Hamming threshold."""
    rng, values = random.Random(seed), []
    for _ in range(count):
        value = (
            rng.choice(values)
            if values and rng.random() < 0.97
            else rng.getrandbits(64)
        )
        values.append(
            value ^ sum(1 << bit for bit in rng.sample(range(bits), rng.randint(0, 6)))
        )
    return np.array(values, np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_hamming_pairs_match_brute_force_per_bucket(radius):
    fingerprints = generate_clustered_values(radius, 300)
    bucket_sizes = [1, 63, 2, 130, 64, 40]
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    pairs = [
        pair
        for batch in find_hamming_pairs(fingerprints, bucket_ends, radius)
        for pair in zip(*batch.tolist())
    ]
    assert sorted(pairs) == [
        (i, j)
        for i, j in combinations(range(300), 2)
        if j < bucket_ends[i]
        and is_within_hamming_distance(
            int(fingerprints[i]), int(fingerprints[j]), radius
        )
    ]


@pytest.mark.parametrize(("radius", "chunk_size"), [(4, 2048), (4, 16), (12, 1)])
def test_skewed_buckets_preserve_connected_components(
    spark, as_if_large, radius, chunk_size
):
    clustered_values = generate_clustered_values(
        7, 70 if chunk_size == 1 else 500, bits=40
    )
    fingerprints = np.unique(clustered_values).view(np.int64).tolist()
    edges_df = find_fingerprint_edges(
        table(spark, "fingerprint long", zip(fingerprints)), radius, chunk_size
    )
    expected_edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if is_within_hamming_distance(*pair, radius)
    )
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == find_connected_components(fingerprints, expected_edges)


def generate_near_duplicates():
    rng = random.Random(3)
    words, texts = random_text(rng, 400).split(), []
    for _ in range(40):
        words[rng.randrange(400)] = random_text(rng, 1)
        texts.append(" ".join(words))
    texts += [
        texts[0].upper(),
        "One two",
        "one\n TWO ",
        "É",
        "é",
        *[random_text(rng, 30)] * 30,
    ]
    return [*enumerate(texts, -5), *edge_case_rows()]


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark, as_if_large):
    rows = generate_near_duplicates()
    result = find_near_duplicate_groups(
        make_documents(spark, rows), chunk_size=4
    ).collect()
    unsigned_rows = (
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in result
    )
    assert sorted_rows(unsigned_rows) == sorted_rows(brute_force_clusters(rows))


def test_deduplication_keeps_one_full_row_per_group(spark):
    duplicates = [(3, "a b c"), (2, "A b c"), (2, "A b c"), (None, "a b c")]
    rows = [*duplicates, (None, "x"), (7, None), (8, "")]
    docs_df = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text", "leader") == [
        (None, "x", "extra"),
        (2, "A b c", "extra"),
        (7, None, "extra"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, tiny_data):
    rows = collect_sorted(
        spark.read.parquet(f"{tiny_data}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in brute_force_clusters(rows)
    ]
    assert collect_sorted(queries.simhash_groups(spark, tiny_data)) == expected
