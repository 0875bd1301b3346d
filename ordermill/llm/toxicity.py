"""Toxicity scoring with a weighted k-nearest-neighbours classifier.

Texts are compared by exact cosine similarity of their TF-IDF vectors, using a block-max inverted
index. An insult is a tiny part of a text, so similarity over all terms would match on topic
instead. The vectors therefore use only discriminative character n-grams selected from the labels,
as is usual for kNN text classifiers (Yang and Pedersen, 1997). An extra term pools all n-grams;
without it, one incidental n-gram would dominate a normalised vector as much as a whole insult.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sqrt,
    xxhash64,
)

from ordermill.llm.arrays import (
    SparseRows,
    top_k_per_group,
    list_array,
    parent_indices,
    struct_array,
)
from ordermill.llm.block_max import BlockMaxIndex, Neighbours
from ordermill.llm.calibration import PlattScale
from ordermill.llm.frames import store
from ordermill.llm.ngrams import Ngrams, TfIdf
from ordermill.llm.texts import apply_text_udf
from ordermill.storage.scratch import scratch_scope

_NGRAM_ORDERS = (5, 6, 7)
_MAX_CANDIDATE_TERMS = 1 << 18
# Maximum terms selected per example, and their minimum score relative to its top term.
_TERMS_PER_EXAMPLE, _NEARLY_AS_SURE = 16, 0.8
# Minimum lift in toxic rate for a term, on a scale from the base rate (0) to always toxic (1).
_MIN_LIFT = 0.35
# Prior weight for the clean class, so that a few distant neighbours cannot flag a text as toxic.
_BENEFIT_OF_DOUBT = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A kNN index of labelled examples, bounded in size by ``fit_toxicity_model``'s arguments."""

    tfidf: TfIdf
    index: BlockMaxIndex
    example_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    scale: PlattScale

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the toxicity probability ``score`` and ``evidence`` for each row.

        The evidence lists the neighbours, nearest first with ties broken by id. Each text is scored
        as a whole, and other columns are ignored. A text that is null, empty or shares no term
        with any example gets the lowest score and no evidence.
        """
        return docs.select("doc_id", self._verdict().alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep the rows that score below ``threshold``, with all columns. Requires no shuffle."""
        return docs.filter(self._verdict()["score"] < threshold)

    def _verdict(self) -> Column:
        item_type = "struct<doc_id: long, toxic: boolean, similarity: double>"
        return apply_text_udf(
            self._judge, f"struct<score: double, evidence: array<{item_type}>>"
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        nearest = self.index.search(self.tfidf.vectors(texts), self.neighbours)
        is_match = nearest.similarity > 0
        evidence = struct_array(
            doc_id=self.example_ids[nearest.number[is_match]],
            toxic=self.toxic[nearest.number[is_match]],
            similarity=nearest.similarity[is_match],
        )
        return struct_array(
            score=self.scale.probabilities(_weighted_toxic_share(nearest, self.toxic)),
            evidence=list_array(is_match.sum(axis=1), evidence),
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 4096,
    num_neighbours: int = 9,
) -> ToxicityModel:
    """Index a deterministic sample of labelled documents. The IDF is fitted on all of ``docs``.

    Null labels and ids, and labels without a document, are ignored. Duplicate texts become one
    example, which is toxic if any of them is labelled toxic. Scores are calibrated on leave-one-out
    votes. With no examples, every text scores 1/3.

    Args:
        labels: An integer ``doc_id``, and ``toxic``: 1 or 0.
        max_examples: Maximum number of labelled documents to sample.
        max_terms: Maximum number of n-grams in the vocabulary.
        num_neighbours: Number of nearest neighbours that vote.
    """
    with scratch_scope(docs.sparkSession):
        examples = store(_sample_labelled_docs(docs, labels, max_examples))
        ngrams = _select_vocabulary(
            examples, *_find_discriminative_terms(examples), max_terms
        )
        tfidf = TfIdf.fit(ngrams, docs).with_pooled_term()
        table = examples.select(
            "doc_id", "toxic", tfidf.column().alias("vector")
        ).toArrow()
    table = table.sort_by("doc_id")
    vectors = SparseRows.from_arrow(table["vector"])
    toxic = table["toxic"].to_numpy()
    index = BlockMaxIndex(vectors, len(tfidf.idf))
    votes = _weighted_toxic_share(
        _drop_self_matches(index.search(vectors, num_neighbours + 1)), toxic
    )
    # Add one clean example to represent a text with no neighbours.
    scale = PlattScale.fit(np.append(votes, 0), np.append(toxic, False))
    return ToxicityModel(
        tfidf, index, table["doc_id"].to_numpy(), toxic, num_neighbours, scale
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample the labels before joining, so they can be broadcast to avoid shuffling ``docs``."""
    valid = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    doc_labels = valid.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return labelled.groupBy(col("text").cast("string").alias("text")).agg(
        F.min("doc_id").cast("long").alias("doc_id"), F.max("toxic").alias("toxic")
    )


def _find_discriminative_terms(examples: DataFrame) -> tuple[Ngrams, np.ndarray]:
    """Return n-grams with a significantly elevated toxic rate, and the lower bound of each rate."""
    base_rate = examples.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0
    toxic_counts, clean_counts = (
        Ngrams(_NGRAM_ORDERS)
        .document_frequencies(examples.filter(condition))
        .toDF("term", name)
        for name, condition in (("hits", col("toxic")), ("misses", ~col("toxic")))
    )
    hits = col("hits")
    misses = coalesce("misses", lit(0))
    # Lower bound of the Wilson score interval for the toxic rate, with z = 2.
    lower_bound = (hits + 2 - 2 * sqrt(hits * misses / (hits + misses) + 1)) / (
        hits + misses + 4
    )
    terms = (
        toxic_counts.join(clean_counts, "term", "left")
        .filter(lower_bound >= base_rate + _MIN_LIFT * (1 - base_rate))
        .orderBy(lower_bound.desc(), "term")
        .limit(_MAX_CANDIDATE_TERMS)
    )
    buckets, scores = terms.select("term", lower_bound).toArrow().columns
    return Ngrams(_NGRAM_ORDERS, buckets.to_numpy()), scores.to_numpy()


def _select_vocabulary(
    examples: DataFrame, candidates: Ngrams, scores: np.ndarray, max_terms: int
) -> Ngrams:
    """Build the vocabulary from each toxic example's top terms, so rare languages are covered."""

    def select_top_terms(texts: pa.Array) -> pa.Array:
        counts = candidates.counts(texts)
        doc_idx = parent_indices(counts.lengths)
        terms = counts.columns
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, doc_idx, scores[terms])
        top_idx = top_k_per_group(doc_idx, scores[terms], terms, _TERMS_PER_EXAMPLE)
        top_idx = top_idx[
            scores[terms[top_idx]] >= _NEARLY_AS_SURE * max_scores[doc_idx[top_idx]]
        ]
        return list_array(
            np.bincount(doc_idx[top_idx], minlength=len(texts)), terms[top_idx]
        )

    term_col = explode(apply_text_udf(select_top_terms, "array<long>")).alias("term")
    top_terms = examples.filter("toxic").select(term_col)
    selected = (
        top_terms.groupBy("term")
        .count()
        .orderBy(desc("count"), "term")
        .limit(max_terms)
    )
    return Ngrams(
        _NGRAM_ORDERS, candidates.vocabulary[selected.toArrow()["term"].to_numpy()]
    )


def _drop_self_matches(nearest: Neighbours) -> Neighbours:
    """Drop each example's self-match, or its farthest neighbour if there is none."""
    is_self = nearest.number == np.arange(len(nearest.number))[:, None]
    keep_idx = np.argsort(is_self, axis=1, kind="stable")[:, :-1]
    return Neighbours(
        *(np.take_along_axis(values, keep_idx, axis=1) for values in nearest)
    )


def _weighted_toxic_share(nearest: Neighbours, toxic: np.ndarray) -> np.ndarray:
    """Return the toxic share of the votes, weighted by cosine similarity to the fourth power."""
    weights = nearest.similarity**4
    toxic_weights = weights * np.append(toxic, False)[nearest.number]
    return toxic_weights.sum(axis=1) / (weights.sum(axis=1) + _BENEFIT_OF_DOUBT)
