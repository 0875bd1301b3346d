"""Exact co-occurrence counts for item pairs that appear in a minimum number of baskets.

No basket is dropped or truncated, and no single task generates all the pairs of a large basket.
Pairs in small baskets are enumerated directly. Large baskets are encoded as one bitmap per item, so
a pair's large-basket count takes one bitmap intersection instead of one row per basket. A pair that
appears in no small basket can only be frequent if each of its items appears in enough large
baskets. Only those items form candidate pairs. They are split into blocks, and each pair of blocks
has its own join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from ordermill.operators.joins import lookup, get_shuffle_partitions
from ordermill.storage.scratch import materialize

_PAIR_KEYS = ["item_a", "item_b"]


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = 128
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that appear in at least ``min_baskets`` baskets.

    Each pair's basket count is returned as ``pair_baskets``.

    Args:
        basket_items: Distinct, non-null pairs of ``basket`` and ``item``.
        block_size: The item count above which a basket is treated as large. It affects only the
            execution strategy, never the result.
    """
    sizes = basket_items.groupBy("basket").count().filter(col("count") > block_size)
    large_baskets = materialize(
        sizes.select("basket", monotonically_increasing_id().alias("bit"))
    )
    is_frequent = col("pair_baskets") >= min_baskets
    if large_baskets.isEmpty():
        return _count_pairs(
            _pairs_within_blocks(_collect_block_items(basket_items, "basket"))
        ).filter(is_frequent)

    basket_items = materialize(
        lookup(basket_items, large_baskets, ["basket"], spread_by=["item"])
    )
    large_basket_items = basket_items.filter(isnotnull("bit"))
    bitmaps = materialize(_build_basket_bitmaps(large_basket_items))
    small_basket_pairs = _count_pairs(
        _pairs_within_blocks(
            _collect_block_items(basket_items.filter(isnull("bit")), "basket")
        )
    )
    frequent_items = bitmaps.filter(col("baskets") >= min_baskets).select("item")
    candidate_pairs = _generate_candidate_pairs(
        large_basket_items, frequent_items, block_size
    ).withColumn("pair_baskets", lit(0))
    pair_counts = _add_large_basket_counts(
        small_basket_pairs.unionByName(candidate_pairs), bitmaps
    ).filter(is_frequent)
    return pair_counts.groupBy(*_PAIR_KEYS).agg(
        F.max("pair_baskets").alias("pair_baskets")
    )


def _build_basket_bitmaps(large_basket_items: DataFrame) -> DataFrame:
    """Return each item's count of large ``baskets`` and their bitmap, as a map of 64-bit words."""
    words = large_basket_items.groupBy("item", expr("bit div 64").alias("word")).agg(
        expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")
    )
    return words.groupBy("item").agg(
        F.sum(bit_count("bits")).alias("baskets"),
        map_from_entries(collect_list(struct("word", "bits"))).alias("bitmap"),
    )


def _generate_candidate_pairs(
    large_basket_items: DataFrame, frequent_items: DataFrame, block_size: int
) -> DataFrame:
    """Generate pairs of frequent items globally, or per basket if that produces fewer pairs."""
    candidates = lookup(
        large_basket_items, frequent_items, ["item"], spread_by=["bit"], how="inner"
    )
    (per_basket_cost,) = (
        candidates.groupBy("bit").count().agg(F.sum(F.pow("count", 2))).first()
    )
    if frequent_items.count() ** 2 <= (per_basket_cost or 0):
        candidates = frequent_items.withColumn("bit", lit(0))
    block_counts = candidates.groupBy("bit").agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )
    block_assignments = lookup(
        candidates, block_counts, ["bit"], spread_by=["item"]
    ).withColumns({"basket": col("bit"), "block": pmod(xxhash64("item"), "blocks")})
    blocks = _collect_block_items(block_assignments, "basket", "blocks", "block")
    return _pairs_within_blocks(blocks).unionByName(_pairs_across_blocks(blocks))


def _add_large_basket_counts(pairs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    for item_col in _PAIR_KEYS:
        item_bitmaps = bitmaps.select("item", "bitmap").toDF(
            item_col, f"{item_col}_bitmap"
        )
        pairs = lookup(pairs, item_bitmaps, [item_col], spread_by=_PAIR_KEYS)
    intersection_counts = map_zip_with(
        "item_a_bitmap",
        "item_b_bitmap",
        lambda _, a, b: zeroifnull(bit_count(a.bitwiseAND(b))),
    )
    count = aggregate(map_values(intersection_counts), lit(0), lambda acc, x: acc + x)
    return pairs.select(
        *_PAIR_KEYS, (col("pair_baskets") + zeroifnull(count)).alias("pair_baskets")
    )


def _collect_block_items(basket_items: DataFrame, *block_keys: str) -> DataFrame:
    items = sort_array(collect_list("item")).alias("items")
    return (
        _repartition_by_keys(basket_items, *block_keys).groupBy(*block_keys).agg(items)
    )


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    remaining_items = F.slice("items", col("place") + 2, size("items"))
    return blocks.select("items", posexplode("items").alias("place", "item_a")).select(
        "item_a", explode(remaining_items).alias("item_b")
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    block = col("block")
    last_block = col("blocks") - 1
    join_keys = ["basket", "low", "high"]
    low_blocks = blocks.filter(block < last_block).select(
        "basket",
        block.alias("low"),
        explode(sequence(block + 1, last_block)).alias("high"),
        col("items").alias("low_items"),
    )
    high_blocks = blocks.filter(block > 0).select(
        "basket",
        explode(sequence(lit(0), block - 1)).alias("low"),
        block.alias("high"),
        col("items").alias("high_items"),
    )
    return (
        _repartition_by_keys(low_blocks, *join_keys)
        .join(_repartition_by_keys(high_blocks, *join_keys).hint("merge"), join_keys)
        .withColumn("one", explode("low_items"))
        .withColumn("other", explode("high_items"))
        .select(
            least("one", "other").alias("item_a"),
            greatest("one", "other").alias("item_b"),
        )
    )


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions.

    Spark would otherwise coalesce partitions by input size, ignoring how many pairs they produce.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_KEYS).agg(F.count("*").alias("pair_baskets"))
