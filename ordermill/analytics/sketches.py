"""Approximate aggregations using bounded-size sketches, which avoid shuffling every id."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    struct,
    xxhash64,
)

from ordermill.functions.money import to_amount

# 2**14 registers take 8 KiB and have a standard error of 0.8%.
_LOG_REGISTERS = 14
# A KLL sketch of this size has a rank error below 0.04%.
_QUANTILE_SKETCH_SIZE = 8192
# Four ids per 64-bit word and six bits per id give a false positive rate of 0.4%.
_IDS_PER_WORD, _BITS_PER_ID = 4, 6


def build_customer_sketches(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate orders by ``keys`` into an ``order_count`` and a HyperLogLog customer ``sketch``."""
    return orders.groupBy(*keys).agg(
        count("*").alias("order_count"),
        hll_sketch_agg(xxhash64("customer_id"), _LOG_REGISTERS).alias("sketch"),
    )


def estimate_customers(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate distinct customers for every subset of ``keys`` by merging stored sketches."""
    return sketches.cube(*keys).agg(
        F.sum("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
    )


def estimate_order_value_quantiles(
    orders: DataFrame, group_col: str, ranks: Mapping[str, float]
) -> DataFrame:
    """Estimate the named order value quantiles per ``group_col`` for orders with positive revenue.

    The grand total row has a null group key. Each quantile is the value of an actual order.
    """
    sketches = (
        orders.filter(col("revenue_cents") > 0)
        .rollup(group_col)
        .agg(
            count("*").alias("order_count"),
            kll_sketch_agg_bigint("revenue_cents", _QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
    )
    quantiles = (
        to_amount(kll_sketch_get_quantile_bigint("sketch", lit(rank))).alias(name)
        for name, rank in ranks.items()
    )
    return sketches.select(group_col, "order_count", *quantiles)


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find values with an estimated frequency of at least ``min_share`` in each string column.

    Builds one frequent-items sketch per column in a single pass, sized to keep the count error
    below ``min_share / 10`` of the row count. Only the sketches are shuffled.
    """
    sketch_size = (lit(ceil(2 / min_share)), lit(ceil(35 / min_share)))
    top_k_exprs = (
        struct(lit(name), call_function("approx_top_k", col(name), *sketch_size))
        for name in columns
    )
    return (
        df.agg(count("*").alias("total_rows"), array(*top_k_exprs).alias("tops"))
        .select("total_rows", inline("tops").alias("column_name", "top"))
        .select(
            "column_name", inline("top").alias("key_value", "approx_rows"), "total_rows"
        )
        .filter(
            isnotnull("key_value")
            & (col("approx_rows") >= col("total_rows") * min_share)
        )
    )


def build_id_bloom_filter(orders: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of order ids as a DataFrame, using about four bytes per id.

    All bits for an id are in one word, so the filter is built with an aggregation and probed with
    a join. It never has to fit on one machine.
    """
    num_words = lit(orders.count() // _IDS_PER_WORD + 1).cast("long")
    bloom_filter = orders.groupBy(_bloom_word_index(num_words)).agg(
        bit_or(_bloom_bit_mask()).alias("bits")
    )
    return bloom_filter.withColumn("words", num_words)


def probe_id_bloom_filter(ids: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_known`` to distinct order ids. It is true for every id in ``bloom_filter``."""
    num_words = bloom_filter.select("words").limit(1).scalar()
    all_bits_set = col("bits").bitwiseAND(_bloom_bit_mask()) == _bloom_bit_mask()
    return (
        ids.select("*", _bloom_word_index(num_words))
        .join(bloom_filter, "word", "left")
        .select(*ids.columns, coalesce(all_bits_set, lit(False)).alias("maybe_known"))
    )


def _bloom_word_index(num_words: Column) -> Column:
    return pmod(xxhash64("order_id"), num_words).alias("word")


def _bloom_bit_mask() -> Column:
    bit_positions = (
        f"shiftright(xxhash64(1, order_id), {6 * n}) & 63" for n in range(_BITS_PER_ID)
    )
    return expr(
        " | ".join(f"shiftleft(1L, int({position}))" for position in bit_positions)
    )
