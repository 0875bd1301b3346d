"""Detect benchmark contamination in training documents by phrase search in a positional index."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from ordermill.functions.columns import with_column_evaluated_once
from ordermill.llm.frames import (
    document_key,
    store,
    materialize_with_cleanup,
    drop_documents,
)
from ordermill.llm.postings import PositionalIndex, term_count, tokenize
from ordermill.operators.joins import lookup


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    one_in: int = 20,
    slop: int = 1,
) -> DataFrame:
    """Measure each document's overlap with passages from ``benchmark``.

    A passage is ``window`` consecutive words of an item's ``text``, or the entire item if it is
    shorter. Text is split with ``postings.tokenize``; null and blank texts have no words. Items
    sharing an ``item_id`` are listed once. Items with a null ID count toward matches but are not
    listed. Duplicate rows get identical results, other columns are ignored, and either input may
    be empty.

    Args:
        one_in: A document is contaminated if at least ``1 / one_in`` of its words match exactly.
        slop: Maximum number of positions a word may be displaced in a proximity match.

    Returns:
        One row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words covered by exact matches),
        ``items`` (sorted IDs of the exactly matched items), ``contaminated``, and ``n_near`` (words
        covered by exact or proximity matches, which reveals lightly edited copies).
    """
    match_stats = materialize_with_cleanup(
        docs.sparkSession, partial(_compute_match_stats, docs, benchmark, window, slop)
    )
    word_counts = docs.select(
        document_key().alias("doc"), term_count(col("text")).alias("n_words")
    )
    return word_counts.join(match_stats, "doc", "left").select(
        col("doc.id").alias("doc_id"),
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("items", array()).alias("items"),
        _is_contaminated(one_in).alias("contaminated"),
        zeroifnull("n_near").alias("n_near"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` would flag, preserving all columns."""
    match_stats = materialize_with_cleanup(
        docs.sparkSession,
        partial(_compute_match_stats, docs, benchmark, window, slop=0),
    )
    return drop_documents(
        docs, match_stats.filter(_is_contaminated(one_in)).select("doc")
    )


def _is_contaminated(one_in: int) -> Column:
    return coalesce(col("n_hit") * one_in >= col("doc_terms"), lit(False))


def _compute_match_stats(
    docs: DataFrame, benchmark: DataFrame, window: int, slop: int
) -> DataFrame:
    """Compute ``doc_terms``, ``n_hit``, ``n_near`` and ``items`` for each matched document."""
    if window < 1 or slop < 0:
        raise ValueError(
            "the window must be positive, and the slop must not be negative"
        )
    passages = store(_extract_passages(benchmark, window))
    index = PositionalIndex.build(
        docs, passages.select(explode("phrase").alias("term"))
    )
    matches = store(index.find(passages, slop))
    is_exact = col("distance") == 0
    coverage = matches.groupBy("doc", "doc_terms").agg(
        _count_covered_words(is_exact).alias("n_hit"),
        _count_covered_words(lit(True)).alias("n_near"),
    )
    exact_matches = lookup(
        matches.filter(is_exact), passages, ["phrase"], spread_by=["doc"], how="inner"
    )
    matched_items = exact_matches.groupBy("doc").agg(
        sort_array(collect_set("item_id")).alias("items")
    )
    return coverage.join(matched_items, "doc", "left")


def _extract_passages(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select("item_id", "text")
    items = with_column_evaluated_once(items, "terms", tokenize(col("text")))
    starts = sequence(lit(1), greatest(size("terms") - window + 1, lit(1)))
    phrases = transform(starts, lambda start: F.slice("terms", start, window))
    non_empty_items = items.filter(size("terms") > 0)
    return non_empty_items.select(
        "item_id", explode(phrases).alias("phrase")
    ).distinct()


def _count_covered_words(condition: Column) -> Column:
    """Build an aggregate counting distinct word positions in matches that satisfy ``condition``."""
    positions = sequence("start", col("start") + size("phrase") - 1)
    covered_positions = array_distinct(flatten(collect_set(when(condition, positions))))
    return size(covered_positions).cast("long")
