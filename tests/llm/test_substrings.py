"""Tests for substring deduplication against a brute-force count of every sliding window."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import cross_checks, queries
from ordermill.llm.arrays import mix64
from ordermill.llm.recompression import find_window_anchors
from ordermill.llm.substrings import remove_repeated_passages
from tests.building import collect_sorted
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    make_documents,
    sorted_rows,
    edge_case_rows,
    random_text,
    split_words,
)

COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def reference_substring_dedup(rows, window):
    tokenized_docs = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    window_counts = Counter(
        words[i : i + window]
        for _, words in tokenized_docs
        for i in range(len(words) - window + 1)
    )
    for doc_id, words in tokenized_docs:
        removed_positions = set()
        for i in range(len(words) - window + 1):
            if window_counts[words[i : i + window]] > 1:
                removed_positions.update(range(i, i + window))
        remaining_words = (
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), " ".join(remaining_words)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.sampled_from([1, 2, 3, 50]),
    st.sampled_from([1, 2, 7, 35, 64]),
)
def test_window_anchor_is_independent_of_context(seed, vocab_size, window):
    rng = np.random.default_rng(seed)

    def generate_word_hashes(count):
        runs = np.repeat(
            rng.integers(vocab_size, size=count), rng.integers(1, 3, size=count)
        )
        return mix64(runs[:count].astype(np.uint64) + np.uint64(seed))

    passage = generate_word_hashes(window + 40)
    anchor_hashes = []
    for prefix_len, suffix_len in ((0, 0), (1, 50), (50, 1), (17, 23)):
        word_hashes = np.concatenate(
            [
                generate_word_hashes(prefix_len),
                passage,
                generate_word_hashes(suffix_len),
            ]
        )
        anchor_hashes.append(
            find_window_anchors(word_hashes, window)[1][
                prefix_len : prefix_len + 41
            ].tolist()
        )
    assert anchor_hashes[0] == anchor_hashes[1] == anchor_hashes[2] == anchor_hashes[3]


def test_anchors_are_stable_across_chunk_boundaries():
    word_hashes = mix64(np.random.default_rng(0).zipf(1.3, 300_000).astype(np.uint64))
    all_anchors = find_window_anchors(word_hashes, 35)[1]
    tail_anchors = find_window_anchors(word_hashes[250_000:], 35)[1]
    assert (all_anchors[250_000:-34] == tail_anchors[:-34]).all()


def test_anchors_are_sparse_in_ordinary_text():
    word_hashes = mix64(np.random.default_rng(1).zipf(1.3, 50_000).astype(np.uint64))
    assert (
        len(np.unique(find_window_anchors(word_hashes, 35)[0])) < len(word_hashes) / 6
    )


def test_matches_brute_force_on_injected_duplicates_and_edge_cases(spark, as_if_large):
    rng = random.Random(1)
    passage = random_text(rng, 60).split()
    frequent_passage = random_text(rng, 40)
    texts = [
        *(
            f"{random_text(rng, rng.randrange(40))}\n{' '.join(passage[start:stop])}\t{random_text(rng, 9)}"
            for start, stop in ((0, 60), (0, 34), (3, 38), (20, 56))
        ),
        " and ".join([random_text(rng, 36)] * 2),
        "la " * 35,
        "lo " * 36,
        "tick tock " * 40,
        *(
            f"{random_text(rng, 5)} {frequent_passage} {random_text(rng, 5)}"
            for _ in range(100)
        ),
        *[random_text(rng, 80)] * 100,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result_df = remove_repeated_passages(make_documents(spark, rows))
    assert collect_sorted(result_df, *COLUMNS) == sorted_rows(
        reference_substring_dedup(rows, 35)
    )


@pytest.mark.parametrize(("alphabet", "window"), [("ab", 14), ("abcde", 6)])
def test_matches_brute_force_on_small_vocabulary(spark, alphabet, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices(alphabet, k=rng.randrange(80))))
        for doc_id in range(40)
    ]
    result_df = remove_repeated_passages(make_documents(spark, rows), window)
    assert collect_sorted(result_df, *COLUMNS) == sorted_rows(
        reference_substring_dedup(rows, window)
    )


def test_reports_removed_ranges(spark):
    result_df = remove_repeated_passages(
        make_documents(spark, [(1, "a b x c d"), (2, "c d a b")]), 2
    )
    assert collect_sorted(result_df, "doc_id", "removed") == [
        (1, [(0, 2), (3, 5)]),
        (2, [(0, 4)]),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, rows):
    result_df = remove_repeated_passages(make_documents(spark, rows))
    assert collect_sorted(result_df, *COLUMNS) == [(1, 0, 0, "")] * len(rows)


def test_query_matches_reference_sql(spark, tiny_data):
    result_df = queries.repeated_passages(spark, tiny_data)
    assert_matches_sql(result_df, tiny_data, cross_checks.REPEATED_PASSAGES_SQL)
