"""Tests for the skew-handling operators, checked against plain Python reference results."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    spark_partition_id,
    when,
)

from ordermill.operators.components import connected_components
from ordermill.operators.joins import lookup
from ordermill.operators.pairs import find_frequent_pairs
from ordermill.operators.sequences import Next, Previous, RunningSum, SlicedWindow
from tests.building import collect_sorted, table


def get_partition_sizes(df):
    return [
        size for _, size in collect_sorted(df.groupBy(spark_partition_id()).count())
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_plain_join_and_reduces_skew(spark, as_if_large, how):
    keys = ["hot"] * 900 + ["cold", "unknown", None] * 10
    skewed_df = table(spark, "id long, key string", enumerate(keys))
    lookup_df = table(
        spark, "key string, value long", [("hot", 1), ("cold", 2), ("unused", 3)]
    )
    joined_df = lookup(skewed_df, lookup_df, ["key"], spread_by=["id"], how=how)
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.join(lookup_df, "key", how)
    )
    assert max(get_partition_sizes(joined_df)) < 450


@pytest.mark.parametrize("keys", [["key"], []], ids=["groups", "whole table"])
def test_window_scans_carry_state_across_slice_boundaries(spark, as_if_large, keys):
    rng = random.Random(7)
    sparse_values = {pos: pos for pos in rng.sample(range(600), 10)}
    rows = [
        (rng.choice("aaaaaabcdefg"), pos, rng.randrange(9), sparse_values.get(pos))
        for pos in range(600)
    ]
    window = SlicedWindow.of(
        table(spark, "key string, place long, amount long, mark long", rows),
        keys,
        desc("place"),
    )
    assert window.slice_count == 8
    mark_col = col("mark")
    scanned = window.scan(
        total=RunningSum(col("amount")), before=Previous(mark_col), after=Next(mark_col)
    )

    expected = []
    for row in rows:
        group = [other for other in reversed(rows) if not keys or other[0] == row[0]]
        index = group.index(row)
        frames = (reversed(group[:index]), group[index + 1 :])
        nearest = [
            next((other[3] for other in frame if other[3] is not None), None)
            for frame in frames
        ]
        expected.append(
            (row[1], sum(other[2] for other in group[: index + 1]), *nearest)
        )
    assert collect_sorted(scanned.rows, "place", "total", "before", "after") == expected


def test_connected_components_handles_long_chains_hubs_and_cycles(spark, as_if_large):
    nodes = [f"n{index:03d}" for index in range(400)] + ["\xe9", "\N{GRINNING FACE}"]
    random.Random(8).shuffle(nodes)
    chain = nodes[:200]
    hub = nodes[200:390]
    cycle = nodes[390:]
    edges = [*zip(chain, chain[1:]), *zip(cycle, cycle[1:] + cycle)]
    edges += [(hub[0], node) for node in hub]
    components_df = connected_components(
        table(spark, "a string, b string", edges + edges[:9])
    )
    expected = [
        (node, min(component))
        for component in (chain, hub, cycle)
        for node in sorted(component)[1:]
    ]
    assert collect_sorted(components_df) == sorted(expected)


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(3, 100), (3, 5), (3, 8), (2, 1), (1, 5)]
)
def test_pair_counts_are_exact_for_any_thresholds(spark, min_baskets, block_size):
    rng = random.Random(9)
    sizes = [40, 30, 30, 22, 9, 7, *(rng.randint(1, 5) for _ in range(40))]
    baskets = [sorted(rng.sample(range(45), size)) for size in sizes]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    items_df = table(spark, "basket long, item long", basket_items)
    pairs_df = find_frequent_pairs(items_df, min_baskets, block_size)
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    assert collect_sorted(pairs_df) == sorted(
        (*pair, n) for pair, n in counts.items() if n >= min_baskets
    )


def test_large_baskets_avoid_quadratic_pair_explosion(spark):
    large_baskets_df = (
        spark.range(200_000).select(explode(lit([1, 2])), "id").toDF("basket", "item")
    )
    items_df = large_baskets_df.union(
        table(spark, "basket int, item long", [(3, 17), (3, 150_000), (3, -1)])
    )
    assert collect_sorted(find_frequent_pairs(items_df, 3)) == [(17, 150_000, 3)]


def test_pairs_shared_by_large_baskets_are_generated_once(spark):
    # 700 baskets with 300 shared and 700 unique items each: 350 million pairs if expanded per basket.
    pos = col("id") % 1000
    basket = floor(col("id") / 1000)
    item = when(pos < 300, pos).otherwise(col("id"))
    items_df = spark.range(700_000).select(basket.alias("basket"), item.alias("item"))
    support_counts_df = find_frequent_pairs(items_df, 3).groupBy("pair_baskets").count()
    assert collect_sorted(support_counts_df) == [(700, 300 * 299 // 2)]
