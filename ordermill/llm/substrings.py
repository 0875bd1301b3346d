"""Exact substring deduplication: remove passages that occur more than once in a corpus.

``recompression`` assigns every window of words an anchor symbol that all its duplicates share.
Consecutive windows of a text with the same anchor form a *span*, and only spans, about one for
every nine words, are compared across the corpus:

1. A span whose anchor is unique contains no repeated window. All other spans are candidates.
2. Candidates with identical words are confirmed as duplicates in full, however many there are.
3. Differing candidates that share an anchor are verified window by window, and windows that turn
   out to be unique are unmarked.

Word ranges are compared by their anchor and an additional 64-bit digest. Every comparison is a
count with map-side aggregation, so even a passage in a third of all documents causes no task skew.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, struct

from ordermill.llm.arrays import (
    iter_byte_ranges,
    list_array,
    parent_indices,
    run_starts,
    spans,
    struct_array,
)
from ordermill.llm.frames import document_key, store, materialize_with_cleanup
from ordermill.llm.recompression import find_window_anchors
from ordermill.llm.texts import Words, map_texts


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including repeats within one document, and duplicates are detected
    on the original input. Words are split on ASCII whitespace and compared exactly. A null text
    has no words, and a text shorter than a window loses none. Repeated rows count as duplicates.
    Other columns are ignored, and empty input gives an empty result.

    Returns:
        One row per input row: ``doc_id``, ``n_words``, ``n_removed``, the remaining words joined by
        one space as ``text``, and the ``removed`` word index ranges (zero-based, end exclusive).
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(document_key().alias("doc"), col("text").cast("string"))
    candidates = materialize_with_cleanup(
        docs.sparkSession, partial(_find_candidate_spans, texts, window)
    )
    signed_ranges = candidates.select(
        "doc", "first", "windows", lit(1).alias("sign")
    ).unionByName(
        _find_unique_windows(texts, candidates, window).withColumns(
            {"windows": lit(1), "sign": lit(-1)}
        )
    )
    id_type = texts.schema["doc"].dataType["id"].dataType.simpleString()
    return map_texts(
        texts.join(_collect_ranges_by_document(signed_ranges), "doc", "left"),
        partial(_remove_repeated_words, window=window),
        f"doc_id {id_type}, n_words long, n_removed long, text string, "
        "removed array<struct<start: long, end: long>>",
    )


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the spans whose anchor occurs more than once."""
    schema = (
        f"anchor long, digest long, doc {_key_type(texts)}, first long, windows long"
    )
    anchor_spans = store(
        map_texts(texts, partial(_extract_anchor_spans, window=window), schema)
    )
    shared_anchors = (
        anchor_spans.groupBy("anchor").count().filter(col("count") > 1).select("anchor")
    )
    # Materialize so that adaptive query execution can split the skewed partition of a hot anchor.
    return anchor_spans.join(store(shared_anchors), "anchor", "left_semi")


def _find_unique_windows(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return the ``doc`` and ``first`` word index of candidate windows that occur only once."""
    variants = candidates.groupBy("anchor", "digest").agg(
        count("*").alias("copies"),
        F.min(struct("doc", "first", "windows")).alias("example"),
    )
    variants = store(variants.select("anchor", "copies", "example.*"))
    unconfirmed_anchors = (
        variants.filter(col("copies") == 1).select("anchor").distinct()
    )
    to_verify = variants.join(store(unconfirmed_anchors), "anchor", "left_semi")
    windows = map_texts(
        texts.join(_collect_ranges_by_document(to_verify), "doc"),
        partial(_expand_windows, window=window),
        f"anchor long, digest long, copies long, doc {_key_type(texts)}, first long",
    )
    # Only single-row groups are kept, so all the minimums come from the same row.
    occurrence_counts = windows.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"),
        struct(
            *(F.min(f"doc.{name}").alias(name) for name in ("id", "text_hash"))
        ).alias("doc"),
        F.min("first").alias("first"),
    )
    return occurrence_counts.filter(col("copies") == 1).select("doc", "first")


def _collect_ranges_by_document(ranges: DataFrame) -> DataFrame:
    fields = [name for name in ranges.columns if name != "doc"]
    return ranges.groupBy("doc").agg(collect_list(struct(*fields)).alias("ranges"))


def _key_type(texts: DataFrame) -> str:
    return texts.schema["doc"].dataType.simpleString()


def _extract_anchor_spans(texts: pa.Array, rows: pa.RecordBatch, window: int) -> dict:
    words = Words.of(texts)
    word_hashes = words.hashes()
    window_counts = np.maximum(words.counts - window + 1, 0)
    window_starts = spans(words.starts, window_counts)
    anchor_ids, anchor_hashes = find_window_anchors(word_hashes, window)
    run_offsets = run_starts(anchor_ids[window_starts])
    row_indices = parent_indices(window_counts)[run_offsets]
    span_starts = window_starts[run_offsets]
    windows_per_span = np.diff(run_offsets, append=len(window_starts))
    return {
        "anchor": anchor_hashes[span_starts].view(np.int64),
        "digest": _hash_ranges(word_hashes, span_starts, windows_per_span + window - 1),
        "doc": rows["doc"].take(row_indices),
        "first": span_starts - words.starts[row_indices],
        "windows": windows_per_span,
    }


def _expand_windows(texts: pa.Array, rows: pa.RecordBatch, window: int) -> dict:
    words = Words.of(texts)
    row_indices, ranges = _flatten_ranges(rows)
    span_indices = parent_indices(ranges["windows"])
    window_starts = spans(ranges["first"], ranges["windows"])
    return {
        "anchor": ranges["anchor"][span_indices],
        "digest": _hash_ranges(
            words.hashes(),
            words.starts[row_indices[span_indices]] + window_starts,
            window,
        ),
        "copies": ranges["copies"][span_indices],
        "doc": rows["doc"].take(row_indices[span_indices]),
        "first": window_starts,
    }


def _remove_repeated_words(texts: pa.Array, rows: pa.RecordBatch, window: int) -> dict:
    words = Words.of(texts)
    num_words = len(words.values)
    row_indices, ranges = _flatten_ranges(rows)
    starts = words.starts[row_indices] + ranges["first"]
    repeated_starts = np.flatnonzero(
        _weighted_coverage(starts, ranges["windows"], ranges["sign"], num_words) > 0
    )
    is_removed = _weighted_coverage(repeated_starts, window, None, num_words) > 0
    remaining_words = words.keep(~is_removed)
    return {
        "doc_id": rows["doc"].field("id"),
        "n_words": words.counts,
        "n_removed": words.counts - remaining_words.counts,
        "text": remaining_words.joined(),
        "removed": _marked_ranges(words, is_removed),
    }


def _flatten_ranges(rows: pa.RecordBatch) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten ``_collect_ranges_by_document`` output into parent row indices and field arrays."""
    ranges = rows["ranges"].flatten()
    row_indices = parent_indices(rows["ranges"].value_lengths().fill_null(0).to_numpy())
    return row_indices, {
        field.name: ranges.field(field.name).to_numpy() for field in ranges.type
    }


def _hash_ranges(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return a 64-bit digest of each range of words."""
    width = word_hashes.itemsize
    byte_ranges = iter_byte_ranges(
        word_hashes.tobytes(), starts * width, (starts + lengths) * width
    )
    digests = map(xxhash.xxh3_64_intdigest, byte_ranges)
    return np.fromiter(digests, np.uint64, len(starts)).view(np.int64)


def _weighted_coverage(
    starts: np.ndarray, lengths: np.ndarray | int, weights: np.ndarray | None, size: int
) -> np.ndarray:
    """Return the total weight of the ranges covering each position."""
    start_weights = np.bincount(starts, weights, size + 1)
    return np.cumsum(start_weights - np.bincount(starts + lengths, weights, size + 1))[
        :size
    ]


def _marked_ranges(words: Words, mask: np.ndarray) -> pa.ListArray:
    """Return each text's maximal ranges of consecutive words where ``mask`` is true."""
    row_indices = parent_indices(words.counts)
    run_offsets = run_starts(np.where(mask, row_indices, -1))
    lengths = np.diff(run_offsets, append=len(mask))[mask[run_offsets]]
    run_offsets = run_offsets[mask[run_offsets]]
    starts = run_offsets - words.starts[row_indices[run_offsets]]
    counts = np.bincount(row_indices[run_offsets], minlength=len(words.counts))
    return list_array(counts, struct_array(start=starts, end=starts + lengths))
