"""Joins that keep partitions balanced when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from ordermill.operators.schema import resolve_name_collisions
from ordermill.storage.paths import SharedPath
from ordermill.storage.scratch import materialize, scratch_folder

BROADCAST_LIMIT_SETTING = "spark.ordermill.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024
_MAX_BLOOM_FILTER_WORDS = 1 << 21
_BROADCAST_BITMAPS = 1 << 22


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how="left",
) -> DataFrame:
    """Join ``rows`` to a lookup table that has at most a few rows per key.

    The lookup table is materialized first to measure its size. If its Parquet size is within
    ``BROADCAST_LIMIT_SETTING`` bytes, it is broadcast and ``rows`` is not shuffled. Otherwise the
    join is salted: each key's rows are distributed across all shuffle partitions by ``spread_by``,
    and each lookup row is replicated only to the partitions that contain its key.

    Args:
        spread_by: Columns of ``rows`` to derive the salt from. They should vary within a join key,
            such as a row id.
        how: ``left`` or ``inner``.
    """
    spark, keys = rows.sparkSession, list(keys)
    folder = scratch_folder(spark, "lookup")
    lookup_df = materialize(lookup_df, folder)
    if fits_broadcast(folder):
        return rows.join(broadcast(lookup_df), keys, how)
    return _salted_join(rows, lookup_df, keys, spread_by, how)


def sparse_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Perform a left ``lookup`` where most rows have no match in ``lookup_df``.

    If the lookup table is too large to broadcast, a Bloom filter selects the rows that may match.
    Only those are shuffled, at the cost of an extra scan of ``rows``.
    """
    folder = scratch_folder(rows.sparkSession, "lookup")
    keys = list(keys)
    lookup_df = materialize(lookup_df, folder)
    if fits_broadcast(folder):
        return rows.join(broadcast(lookup_df), keys, "left")
    bloom_filter, might_contain = _build_bloom_filter(lookup_df, keys)
    candidates, unmatched = (
        rows.join(bloom_filter, might_contain, how)
        for how in ("left_semi", "left_anti")
    )
    joined = _salted_join(candidates, lookup_df, keys, spread_by, "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def join_flags(
    rows: DataFrame,
    source: DataFrame,
    row_key: Sequence[str],
    flags: Mapping[str, Column],
) -> DataFrame:
    """Add a boolean column per flag, true if a matching ``source`` row satisfies its condition.

    Flags for 64 consecutive positions are packed into one bitmap, so the flags for a few hundred
    million rows can be broadcast. If the materialized bitmaps are too large for that, a Bloom
    filter selects the rows that may have a flag set. Only those are shuffled, without skew, and
    ``rows`` is scanned twice.
    """
    *leading_keys, last_key = row_key
    block, offset = col(last_key), lit(0)
    if dict(rows.dtypes)[last_key] in ("int", "bigint"):
        block, offset = shiftright(block, 6), block.bitwiseAND(63).cast("int")
    keys = [*map(col, leading_keys), block]
    mask = call_function("shiftleft", lit(1).cast("long"), offset)
    bitmaps = (
        source.filter(reduce(or_, flags.values()))
        .groupBy(*keys)
        .agg(*(bit_or(when(condition, mask)) for condition in flags.values()))
    )
    temp_cols = resolve_name_collisions(
        [f"_{i}" for i in range(len(bitmaps.columns) + 1)], taken=rows.columns
    )
    key_cols = temp_cols[: len(keys)]
    bitmap_cols = temp_cols[len(keys) : -1]
    offset_col = temp_cols[-1]
    folder = scratch_folder(rows.sparkSession, "flags")
    bitmaps = bitmaps.toDF(*key_cols, *bitmap_cols).sortWithinPartitions(*key_cols)
    bitmaps = materialize(bitmaps, folder, dense=True)
    bit_key_cols = [*key_cols, offset_col]
    rows = rows.withColumns(dict(zip(bit_key_cols, [*keys, offset])))
    if fits_broadcast(folder) and bitmaps.count() <= _BROADCAST_BITMAPS:
        joined = rows.join(broadcast(bitmaps), key_cols, "left")
    else:
        any_flag = reduce(
            lambda acc, bitmap: acc.bitwiseOR(bitmap), map(zeroifnull, bitmap_cols)
        )
        exploded = bitmaps.withColumn(offset_col, explode(sequence(lit(0), lit(63))))
        bloom_filter, might_contain = _build_bloom_filter(
            exploded.filter(getbit(any_flag, offset_col) == 1), bit_key_cols
        )
        candidates, unmatched = (
            rows.join(bloom_filter, might_contain, how)
            for how in ("left_semi", "left_anti")
        )
        candidates = candidates.join(bitmaps.hint("merge"), key_cols, "left")
        joined = unmatched.unionByName(candidates, allowMissingColumns=True)
    flag_values = (getbit(zeroifnull(name), offset_col) == 1 for name in bitmap_cols)
    return joined.withColumns(dict(zip(flags, flag_values))).drop(*temp_cols)


def fits_broadcast(folder: SharedPath) -> bool:
    """Return whether the size of the table in ``folder`` is within ``BROADCAST_LIMIT_SETTING``."""
    limit = folder.spark.conf.get(
        BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
    )
    return folder.size() <= int(limit)


def salt(spark: SparkSession, *spread_by: Column | str) -> Column:
    """Return a deterministic salt below the shuffle partition count, for splitting skewed keys."""
    return pmod(xxhash64(*spread_by), get_shuffle_partitions(spark))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def semi_join(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``stored`` rows whose key is in ``incoming``, prefiltering them before the shuffle."""
    return apply_bloom_filter(stored, incoming, keys).join(
        incoming, list(keys), "left_semi"
    )


def anti_join(incoming: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``incoming`` rows with new keys, prefiltering ``stored`` keys before the shuffle."""
    return incoming.join(
        apply_bloom_filter(stored.select(*keys), incoming, keys),
        list(keys),
        "left_anti",
    )


def apply_bloom_filter(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``stored`` rows that pass a Bloom filter built from the ``incoming`` keys.

    The filter is a table of at most ``_MAX_BLOOM_FILTER_WORDS`` 64-bit words, so it is always
    broadcast. All matching rows pass. The false positive rate is about 1% at ten million incoming
    keys, and increases beyond that.
    """
    if stored.select(*keys).dtypes != incoming.select(*keys).dtypes:
        raise ValueError(
            f"the stored and the arriving {', '.join(keys)} differ in type"
        )
    return stored.join(*_build_bloom_filter(incoming, keys), "left_semi")


def _salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    salted = rows.withColumn("_salt", salt(rows.sparkSession, *spread_by))
    replicated = salted.select(*keys, "_salt").distinct().join(lookup_df, keys)
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Column]:
    """Return a broadcast table of filter words and the join condition that tests membership."""
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(_MAX_BLOOM_FILTER_WORDS))
    offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 40, 48)
    )
    one = lit(1).cast("long")
    bit1, bit2, bit3 = (call_function("shiftleft", one, offset) for offset in offsets)
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    words = df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    might_contain = (word_index == words["_word"]) & (
        mask.bitwiseAND(words["_bits"]) == mask
    )
    return broadcast(words), might_contain
