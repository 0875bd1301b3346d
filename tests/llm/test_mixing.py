"""Tests for source mixing, with apportionment checked against sequential seat allocation."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import queries
from ordermill.llm.apportionment import allocate_capped_shares, apportion_sainte_lague
from ordermill.llm.mixing import MixSettings, mix_sources, plan_mix
from tests.building import collect_sorted
from tests.llm.corpus import make_documents, edge_case_rows, random_text, split_words

SMALL_MIX_SETTINGS = MixSettings(block_words=4, shard_docs=20)
WEIGHTS = {"hot": 1, "rare": 2, "usual": 3, None: 1}


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=9).filter(any),
    st.integers(0, 120),
)
def test_apportionment_assigns_seats_to_highest_quotients(votes, total_seats):
    seats = [0] * len(votes)
    for _ in range(total_seats):
        seats[
            max(range(len(votes)), key=lambda i: Fraction(votes[i], 2 * seats[i] + 1))
        ] += 1
    assert apportion_sainte_lague(np.array(votes), total_seats).tolist() == seats


def test_apportionment_scales_to_large_seat_counts():
    assert apportion_sainte_lague(np.array([1, 0, 3]), 10**12).tolist() == [
        25 * 10**10,
        0,
        75 * 10**10,
    ]


def test_capped_allocation_redistributes_excess():
    assert allocate_capped_shares(120, [1, 2, 3], [500, 500, 500]) == [20, 40, 60]
    assert allocate_capped_shares(120, [1, 2, 3, 0], [500, 45, 30, 9]) == [
        45,
        45,
        30,
        0,
    ]
    assert allocate_capped_shares(120, [1, 1], [10, 0]) == [10, 0]


@pytest.fixture
def corpus(spark):
    rng = random.Random(0)
    sources = ["hot"] * 200 + ["usual"] * 80 + [None] * 30 + ["rare", "unweighted"]
    rows = [
        (doc_id, random_text(rng, rng.randint(1, 40)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (doc_id, text, "usual")
        for doc_id, text in edge_case_rows()
        if len(text or "") < 9999
    ]
    return make_documents(spark, rows, ", source string")


def test_each_source_is_within_one_block_of_target(corpus):
    plan = plan_mix(corpus, WEIGHTS, SMALL_MIX_SETTINGS).collect()
    assert len(plan) == corpus.count()
    sampled_words, source_sizes = Counter(), Counter()
    for row in plan:
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source_size, row.target] += row.taken
        source_sizes[row.source_size, row.target] += row.size
    assert all(size == total for (size, _), total in source_sizes.items())
    assert all(
        abs(word_count - target) <= 4
        for (_, target), word_count in sampled_words.items()
    )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        source_sizes.total()
    )
    plan_by_id = {row.doc_id: row for row in plan}
    assert (plan_by_id[310].taken, plan_by_id[311].taken) == (
        3 * plan_by_id[310].size,
        0,
    )


def test_plan_depends_on_seed_but_not_partitioning(corpus, configure):
    baseline = collect_sorted(plan_mix(corpus, WEIGHTS, SMALL_MIX_SETTINGS))
    configure({"spark.sql.shuffle.partitions": 3})
    assert (
        collect_sorted(plan_mix(corpus.repartition(5), WEIGHTS, SMALL_MIX_SETTINGS))
        == baseline
    )
    reseeded_settings = MixSettings(block_words=4, shard_docs=20, seed=5)
    assert collect_sorted(plan_mix(corpus, WEIGHTS, reseeded_settings)) != baseline


def test_mix_matches_planned_word_counts_and_preserves_columns(corpus):
    mixed_df = mix_sources(corpus, WEIGHTS, SMALL_MIX_SETTINGS)
    assert mixed_df.columns == [*corpus.columns, "copy"]
    actual_counts = Counter()
    planned_counts = Counter()
    for row in mixed_df.collect():
        assert row["size"] == row["shard"] == "extra"
        actual_counts[row.doc_id] += len(split_words(row.text))
    for row in plan_mix(corpus, WEIGHTS, SMALL_MIX_SETTINGS).collect():
        planned_counts[row.doc_id] += row.taken
    assert actual_counts == planned_counts


@pytest.mark.parametrize("texts", [[], [None, ""], ["word " * 200_000]])
def test_single_source_is_sampled_exactly_once(spark, texts):
    docs_df = make_documents(
        spark,
        [(doc_id, text, None) for doc_id, text in enumerate(texts)],
        ", source string",
    )
    expected = [(len(split_words(text)),) * 2 for text in texts]
    assert collect_sorted(plan_mix(docs_df, WEIGHTS), "size", "taken") == expected


def test_exceeding_max_sources_raises(corpus):
    with pytest.raises(ValueError, match="more than 2 sources"):
        plan_mix(corpus, WEIGHTS, MixSettings(max_sources=2))


def test_query_assigns_source_weights_in_code_point_order(spark, tmp_path):
    sources = ["a", None, "Z", "é", "b"]
    rows = [(doc_id, "word " * 900, source) for doc_id, source in enumerate(sources)]
    make_documents(spark, rows, ", source string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = collect_sorted(
        queries.source_mix(spark, str(tmp_path)), "doc_id", "target"
    )
    assert [target for _, target in result] == [1000, 1000, 500, 500, 1500]
