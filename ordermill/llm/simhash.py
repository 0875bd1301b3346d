"""Near-duplicate detection using SimHash fingerprints.

Fingerprints are deduplicated first. Their bits are then split into more blocks than the Hamming
radius, so every matching pair shares a bucket of fingerprints that agree on some combination of
blocks (Manku et al., "Detecting near-duplicates for web crawling", 2007). Buckets are searched
with ``bit_slices``. Skewed buckets are split into chunks, and each pair of chunks is a separate
unit of work. Every matching pair is found, but a task emits only a spanning forest of its edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from ordermill.functions.columns import column
from ordermill.llm.arrays import (
    lengths_to_offsets,
    iter_byte_ranges,
    parent_indices,
    spans,
)
from ordermill.llm.bit_slices import BITS, unpack_bits, find_hamming_pairs, pack_bits
from ordermill.llm.frames import (
    document_key,
    store,
    materialize_with_cleanup,
    unused_column_name,
    drop_documents,
)
from ordermill.llm.texts import Words, apply_text_udf
from ordermill.operators.components import connected_components, merge_roots
from ordermill.operators.joins import lookup, semi_join

_HASH_SEED = 42
_MAX_RADIUS = 16
_MAX_AGREEING_FIELDS = 4


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, radius: int = 4, chunk_size: int = 2048
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance ``radius``.

    Null and blank texts have fingerprint zero and are matched like any other. Repeated rows count
    as duplicates. A group's id is null only if all of its document ids are null. Other columns
    are ignored, and empty input gives an empty result.

    Args:
        shingle: The number of words per shingle; see ``simhash_fingerprint``.
        chunk_size: Target chunk size for splitting large buckets. It does not affect the result.

    Returns:
        One row per input row: ``doc_id``, its ``fingerprint``, and the smallest id of its group as
        ``component_id``.
    """

    def build_groups() -> DataFrame:
        return _assign_group_representatives(docs, shingle, radius, chunk_size).select(
            col("doc.id").alias("doc_id"),
            "fingerprint",
            col("leader.id").alias("component_id"),
        )

    return materialize_with_cleanup(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4, chunk_size: int = 2048
) -> DataFrame:
    """Keep the full row with the smallest id in each group from ``find_near_duplicate_groups``."""

    def find_duplicates() -> DataFrame:
        grouped = _assign_group_representatives(docs, shingle, radius, chunk_size)
        key_counts = grouped.groupBy(
            "doc", (col("doc") == col("leader")).alias("leads")
        ).count()
        return key_counts.filter(~col("leads") | (col("count") > 1))

    duplicates = materialize_with_cleanup(docs.sparkSession, find_duplicates)
    deduplicated = drop_documents(docs, duplicates.select("doc"))
    # Exact duplicates of a representative share its key, so drop them all and add one back.
    key_col = unused_column_name(docs, "leader")
    keys_to_restore = duplicates.filter("leads").select(col("doc").alias(key_col))
    if keys_to_restore.isEmpty():
        return deduplicated
    representatives = semi_join(
        docs.withColumn(key_col, document_key()), keys_to_restore, [key_col]
    )
    return deduplicated.union(
        representatives.dropDuplicates([key_col]).select(*map(column, docs.columns))
    )


def simhash_fingerprint(shingle: int = 4) -> Column:
    """Return the SimHash of ``text`` as a long, setting the bits set in over half its shingle hashes.

    ASCII letters are lower-cased. A shingle is ``shingle`` consecutive words joined by one space
    and hashed with XXH64. A shorter text is a single shingle, and a text without words has none.
    """
    if shingle < 1:
        raise ValueError("a shingle needs at least one word")
    return apply_text_udf(partial(_compute_fingerprints, shingle=shingle), "long")


def find_fingerprint_edges(
    fingerprints: DataFrame, radius: int, chunk_size: int
) -> DataFrame:
    """Return edges that transitively connect all fingerprints within Hamming distance ``radius``.

    The input must be materialized and have distinct ``fingerprint`` values.
    """
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(f"the radius must be between 0 and {_MAX_RADIUS}")
    masks = _bucket_masks(fingerprints.count(), radius, chunk_size)
    bucketed = fingerprints.select(
        "fingerprint", explode(lit(masks)).alias("mask")
    ).withColumn("bucket", col("fingerprint").bitwiseAND(col("mask")))
    skewed_buckets = (
        bucketed.groupBy("mask", "bucket")
        .agg(ceil(count("*") / chunk_size).alias("chunks"))
        .filter(col("chunks") > 2)
    )
    candidate_groups = (
        lookup(bucketed, skewed_buckets, ["mask", "bucket"], spread_by=["fingerprint"])
        .withColumn("piece", explode_outer(_chunk_pairs(col("chunks"))))
        .repartition("mask", "bucket", "piece")
        .groupBy("mask", "bucket", "piece")
        .agg(sort_array(collect_list("fingerprint")).alias("members"))
    )
    # Sort so that a retried task builds the same batches and emits the same spanning forest.
    candidate_groups = candidate_groups.sortWithinPartitions(
        "mask", "bucket", "piece"
    ).select("members")
    return candidate_groups.mapInArrow(
        partial(_find_spanning_edges, radius=radius), "one long, other long"
    )


def _assign_group_representatives(
    docs: DataFrame, shingle: int, radius: int, chunk_size: int
) -> DataFrame:
    """Return each row's ``doc`` key, ``fingerprint`` and group representative key (``leader``)."""
    fingerprinted = store(
        docs.select(document_key(), simhash_fingerprint(shingle)).toDF(
            "doc", "fingerprint"
        )
    )
    sort_key = struct(col("doc.id").isNull().alias("nameless"), "doc")
    aggregations = F.min(sort_key).alias("first"), count("*").alias("rows")
    distinct = store(fingerprinted.groupBy("fingerprint").agg(*aggregations))
    roots = connected_components(find_fingerprint_edges(distinct, radius, chunk_size))
    members = distinct.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    members = members.withColumn("root", coalesce("root", "fingerprint"))
    groups = (
        members.groupBy("root")
        .agg(F.min("first")["doc"].alias("leader"), F.sum("rows").alias("size"))
        .filter(col("size") > 1)
    )
    assignments = lookup(
        members, groups, ["root"], spread_by=["fingerprint"], how="inner"
    )
    fingerprinted = lookup(
        fingerprinted,
        assignments.select("fingerprint", "leader"),
        ["fingerprint"],
        spread_by=["doc"],
    )
    return fingerprinted.withColumn("leader", coalesce("leader", "doc"))


def _bucket_masks(num_fingerprints: int, radius: int, chunk_size: int) -> np.ndarray:
    """Return bit masks such that any two fingerprints within ``radius`` agree on at least one.

    More blocks give more masks, but each is more selective. Blocks are added, up to a limit, until
    the average bucket fits in a chunk.
    """
    matching_blocks = 1
    while matching_blocks < _MAX_AGREEING_FIELDS:
        if (
            num_fingerprints >> (BITS * matching_blocks // (radius + matching_blocks))
            <= chunk_size
        ):
            break
        matching_blocks += 1
    boundaries = [
        BITS * i // (radius + matching_blocks)
        for i in range(radius + matching_blocks + 1)
    ]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    return np.array(
        list(map(sum, combinations(block_masks, matching_blocks))), np.uint64
    ).view(np.int64)


def _chunk_pairs(num_chunks: Column) -> Column:
    """Return an id for each pair of the fingerprint's chunk with another, or null if unsplit."""
    chunk_id = pmod(xxhash64("fingerprint"), num_chunks)
    other_ids = array_remove(sequence(lit(0).cast("long"), num_chunks - 1), chunk_id)
    return transform(
        other_ids,
        lambda other: least(chunk_id, other) * num_chunks + greatest(chunk_id, other),
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_sizes = batch["members"].value_lengths().to_numpy()
        fingerprints = batch["members"].flatten().to_numpy()
        group_ends = np.repeat(np.cumsum(group_sizes), group_sizes)
        distinct, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(distinct))
        for pairs in find_hamming_pairs(
            fingerprints.view(np.uint64), group_ends, radius
        ):
            roots = merge_roots(roots, node_ids[pairs])
        non_roots = np.flatnonzero(roots != np.arange(len(distinct)))
        yield pa.record_batch(
            {"one": distinct[non_roots], "other": distinct[roots[non_roots]]}
        )


def _compute_fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    counts, hashes = _hash_shingles(Words.of(pc.ascii_lower(texts)), shingle)
    # Deriving bit counts from byte histograms takes an eighth of the passes of counting each bit.
    bin_offsets = parent_indices(counts) * 256
    byte_bits = unpack_bits(np.arange(256, dtype=np.uint8)) * 1.0
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(counts) * 256).reshape(-1, 256)
        @ byte_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        pack_bits(2 * np.hstack(bit_counts) > counts[:, None]).ravel().view(np.int64)
    )


def _hash_shingles(words: Words, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle count of each text and a flat array of all shingle hashes."""
    joined_text = Words(words.values, np.array([len(words.values)])).joined()
    data = joined_text.cast(pa.binary())[0].as_py()
    byte_offsets = lengths_to_offsets(pc.binary_length(words.values).to_numpy() + 1)
    widths = np.minimum(words.counts, shingle)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = spans(words.starts, counts)
    byte_ends = byte_offsets[starts + np.repeat(widths, counts)] - 1
    hashes = map(
        xxhash.xxh64_intdigest,
        iter_byte_ranges(data, byte_offsets[starts], byte_ends),
        repeat(_HASH_SEED),
    )
    return counts, np.fromiter(hashes, np.uint64, len(starts))
