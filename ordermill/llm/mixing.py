"""Resample a corpus to target source weights, in fixed-size blocks of words.

Each source's documents are hash-partitioned into shards and concatenated in a seeded order. Blocks
are apportioned by the Sainte-Lague method, first to the sources by target and then to each
source's shards by size. A shard fills its quota with consecutive blocks from a seeded starting
block, wrapping around at the end. As a result, the repeat counts of a shard's words differ by at
most one, and at most two of its documents are split.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    broadcast,
    col,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from ordermill.llm.apportionment import allocate_capped_shares, apportion_sainte_lague
from ordermill.llm.frames import unused_column_name, with_text
from ordermill.llm.texts import word_count

Weights = Mapping[str | None, float]

_WORD_AND_SPACE = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
_SHARD_RANGE = pa.struct(
    {"source": pa.string(), "first": pa.int64(), "count": pa.int64()}
)
_QUOTA = pa.struct(
    dict.fromkeys(["shard", "shard_size", "words", "source_size"], pa.int64())
    | {"target": pa.float64()}
)


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing. Sizes are in words, delimited by ASCII whitespace.

    Attributes:
        share: The size of the mix as a multiple of the corpus size.
        max_repeats: The maximum number of times a word is sampled.
        shard_docs: Target documents per shard, increased if needed for ``max_shards``.
        max_sources: The maximum number of sources; exceeding it raises an error. Together with
            ``max_shards`` it bounds the quota table, which is computed on the driver and broadcast.
    """

    share: float = 1.0
    max_repeats: int = 3
    block_words: int = 32
    seed: int = 0
    shard_docs: int = 512
    max_shards: int = 200_000
    max_sources: int = 200_000


def count_by_source(
    docs: DataFrame, limit: int = MixSettings.max_sources
) -> dict[str | None, int]:
    """Count the documents per ``source``, with sources sorted by code point and null last."""
    counts = (
        docs.groupBy(col("source").cast("string")).count().limit(limit + 1).collect()
    )
    if len(counts) > limit:
        raise ValueError(f"there are more than {limit} sources; group them first")
    return dict(sorted(counts, key=lambda row: (row[0] is None, row[0])))


def plan_mix(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute the word ranges to sample from each document.

    A source's target is its share by ``weights``, capped at ``max_repeats`` times its size, with
    the excess redistributed to the other sources. Null is treated as a regular source, and a source
    without a weight is not sampled. A null text has size 0. Duplicate rows and rows with null ids
    count as separate documents. Other columns are ignored, and an empty table gives an empty plan.
    The result is deterministic.

    Returns:
        One row per input row: ``doc_id``, its ``size``, the ``source_size`` and ``target`` of its
        source, the number of words ``taken`` including repeats, and their index ranges, ``pieces``.
    """
    planned, plan_col = _with_mix_plan(
        docs.select("doc_id", "source", "text"), weights, settings
    )
    sampled_words = aggregate(
        "pieces",
        lit(0).cast("long"),
        lambda acc, piece: acc + piece["end"] - piece["start"],
    )
    return planned.select("doc_id", f"{plan_col}.*").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "pieces",
    )


def mix_sources(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the mixed corpus: one row per piece of ``plan_mix``, with all document columns.

    ``text`` is sliced to the piece's word range, and ``copy`` numbers the pieces of a document
    from 0; an input column of that name is replaced.
    """
    planned, plan_col = _with_mix_plan(docs, weights, settings)
    index_col = unused_column_name(planned, "number")
    piece_col = unused_column_name(planned, "piece")
    pieces = planned.select(
        "*", posexplode(f"{plan_col}.pieces").alias(index_col, piece_col)
    )
    start = col(piece_col)["start"]
    length = col(piece_col)["end"] - col(piece_col)["start"]
    words = regexp_extract_all("text", lit(_WORD_AND_SPACE), 0)
    sliced_text = array_join(
        F.slice(words, (start + 1).cast("int"), length.cast("int")), ""
    )
    text = when(length == col(plan_col)["size"], col("text")).otherwise(sliced_text)
    return (
        with_text(pieces, text)
        .withColumn("copy", col(index_col))
        .drop(plan_col, index_col, piece_col)
    )


def _with_mix_plan(
    docs: DataFrame, weights: Weights, settings: MixSettings
) -> tuple[DataFrame, str]:
    """Add each document's plan as a struct column. Return the DataFrame and the column name."""
    shard_col, size_col, hash_col, quota_col, plan_col = (
        unused_column_name(docs, name)
        for name in ("shard", "size", "draw", "quota", "plan")
    )
    shard_ranges = _allocate_shard_ranges(docs, settings)
    df = _with_shard(docs, shard_ranges, shard_col, settings.seed).withColumns(
        {
            size_col: word_count(),
            hash_col: xxhash64(lit(settings.seed + 1), "doc_id", "text"),
        }
    )
    sizes = (
        df.groupBy(col("source").cast("string"), shard_col)
        .agg(F.sum(size_col))
        .collect()
    )
    quotas = pa.table(
        {quota_col: pa.array(_compute_shard_quotas(sizes, weights, settings), _QUOTA)}
    )
    quotas = broadcast(docs.sparkSession.createDataFrame(quotas))
    df = df.join(quotas, col(shard_col) == col(quota_col)["shard"])

    shard_window = Window.partitionBy(shard_col).orderBy(hash_col, "doc_id")
    end_offset = F.sum(size_col).over(
        shard_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    df = df.withColumn(plan_col, end_offset - col(size_col))
    plan = struct(
        col(size_col).alias("size"),
        col(quota_col)["source_size"].alias("source_size"),
        col(quota_col)["target"].alias("target"),
        _selected_word_ranges(
            col(plan_col), col(size_col), col(quota_col), settings
        ).alias("pieces"),
    )
    return (
        df.withColumn(plan_col, plan).drop(shard_col, size_col, hash_col, quota_col),
        plan_col,
    )


def _allocate_shard_ranges(docs: DataFrame, settings: MixSettings) -> pa.StructArray:
    """Assign each source a contiguous range of shard ids, proportional to its document count."""
    counts = count_by_source(docs, settings.max_sources)
    docs_per_shard = max(
        settings.shard_docs, sum(counts.values()) / settings.max_shards
    )
    ranges, first_shard = [], 0
    for source, count in counts.items():
        ranges.append((source, first_shard, math.ceil(count / docs_per_shard)))
        first_shard += ranges[-1][2]
    return pa.array(ranges, _SHARD_RANGE)


def _with_shard(
    docs: DataFrame, ranges: pa.StructArray, shard_col: str, seed: int
) -> DataFrame:
    ranges_df = docs.sparkSession.createDataFrame(pa.table({shard_col: ranges}))
    shard_range = col(shard_col)
    joined = docs.join(
        broadcast(ranges_df),
        col("source").cast("string").eqNullSafe(shard_range["source"]),
    )
    doc_hash = xxhash64(lit(seed), "doc_id", "text")
    return joined.withColumn(
        shard_col, shard_range["first"] + pmod(doc_hash, shard_range["count"])
    )


def _compute_shard_quotas(
    shard_sizes: list[Row], weights: Weights, settings: MixSettings
) -> list[tuple]:
    """Return a ``_QUOTA`` tuple for each (source, shard, size) row."""
    sizes_by_source = defaultdict(dict)
    for source, shard, size in sorted(shard_sizes, key=lambda row: row[1]):
        sizes_by_source[source][shard] = size
    totals = [sum(shards.values()) for shards in sizes_by_source.values()]
    targets = allocate_capped_shares(
        settings.share * sum(totals),
        [weights.get(source, 0) for source in sizes_by_source],
        [settings.max_repeats * total for total in totals],
    )
    source_blocks = apportion_sainte_lague(
        np.array(targets), math.ceil(sum(targets) / settings.block_words)
    )
    quotas = []
    for shards, total, target, num_blocks in zip(
        sizes_by_source.values(), totals, targets, source_blocks.tolist()
    ):
        shard_blocks = apportion_sainte_lague(
            np.array(list(shards.values())), num_blocks
        ).tolist()
        for (shard, size), count in zip(shards.items(), shard_blocks):
            word_quota = min(count * settings.block_words, settings.max_repeats * size)
            quotas.append((shard, size, word_quota, total, target))
    return quotas


def _selected_word_ranges(
    offset: Column, size: Column, quota: Column, settings: MixSettings
) -> Column:
    """Return a document's word ranges in the selected blocks, across all passes over its shard."""
    num_blocks = greatest(floor(quota["shard_size"] / settings.block_words), lit(1))
    first_word = (
        pmod(xxhash64(lit(settings.seed), quota["shard"]), num_blocks)
        * settings.block_words
    )

    def range_for_pass(pass_index: Column) -> Column:
        relative_start = first_word - offset - pass_index * quota["shard_size"]
        start = greatest(relative_start, lit(0))
        end = least(relative_start + quota["words"], size)
        return struct(start.alias("start"), end.alias("end"))

    ranges = transform(sequence(lit(0), lit(settings.max_repeats)), range_for_pass)
    return F.filter(ranges, lambda piece: piece["start"] < piece["end"])
