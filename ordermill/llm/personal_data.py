"""Detect and redact personal data (PII) using weak supervision, without any labelled text.

Regex, gazetteer and context ``labelers`` vote on candidate spans. Spark counts the vote patterns
over the whole corpus, expectation-maximisation estimates labeler accuracies from the counts, and
the resulting soft labels train a classifier which also uses each span's shape and context words.
Its predictions are added to the validated ``identifiers``, which are always kept.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, xxhash64

from ordermill.llm.arrays import SPARSE_VECTOR, SparseRows
from ordermill.llm.calibration import sigmoid
from ordermill.llm.frames import store, with_text
from ordermill.llm.ftrl import Ftrl
from ordermill.llm.identifiers import find_identifiers
from ordermill.llm.label_model import fit_accuracies, compute_posteriors
from ordermill.llm.labelers import KINDS, LABELERS, Candidate, find_candidates, votes_on
from ordermill.llm.texts import map_texts, apply_text_udf
from ordermill.storage.scratch import scratch_scope

_NUM_FEATURES = 1 << 16
_DETAIL_WEIGHT = 0.25
_FTRL_SETTINGS = Ftrl(alpha=0.5, beta=0.5, l1=0.001, l2=0.01)
_VOTES_TYPE = pa.list_(pa.int32())
_SPAN_STRUCT = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "sure": pa.bool_(),
        "score": pa.float64(),
    }
)
_SPANS_TYPE = (
    "array<struct<kind: string, start: long, end: long, sure: boolean, score: double>>"
)


@dataclass(frozen=True)
class PersonalDataModel:
    """The span classifier's ``weights``, and the estimated ``accuracies`` by kind and labeler."""

    weights: np.ndarray
    accuracies: dict[str, dict[str, float]]

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each input row's ``doc_id`` and detected ``spans``, sorted by start, then kind.

        A span has a ``kind``, ``start`` and exclusive ``end`` in code points, and a ``score``;
        ``sure`` marks validated identifiers, which score 1. Spans of different kinds may overlap.
        Null and empty texts have none. Duplicate rows get equal results; other columns are ignored.
        """

        def find_spans(texts: pa.Array) -> pa.Array:
            return pa.array(map(self._spans, texts.to_pylist()), pa.list_(_SPAN_STRUCT))

        return docs.select(
            "doc_id", apply_text_udf(find_spans, _SPANS_TYPE).alias("spans")
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each detected span with a tag such as ``[EMAIL]``, keeping all rows and columns.

        Overlapping spans get the tag of the first. Null texts stay null. No shuffle is needed.
        """

        def redact_batch(texts: pa.Array) -> pa.Array:
            return pa.array(map(self._redacted, texts.to_pylist()), pa.string())

        return with_text(docs, coalesce(apply_text_udf(redact_batch, "string"), "text"))

    def _spans(self, text: str) -> list[tuple]:
        spans = []
        for candidate in find_candidates(text, find_identifiers(text)):
            score = 1.0 if candidate.is_identifier else self._score(candidate)
            if score > 0.5:
                spans.append((*candidate.span, candidate.is_identifier, score))
        return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))

    def _score(self, candidate: Candidate) -> float:
        features = _extract_features(candidate, votes_on(candidate))
        return float(sigmoid(self.weights[list(features)] @ list(features.values())))

    def _redacted(self, text: str) -> str | None:
        """Return the redacted text, or None if unchanged to avoid sending it back to the JVM."""
        parts, cursor = [], 0
        for kind, start, end, *_ in self._spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None


def fit_personal_data_model(
    docs: DataFrame, examples_per_pattern: int = 200
) -> PersonalDataModel:
    """Fit on the ``text`` of all ``docs``. Without candidates it finds only validated identifiers.

    Args:
        examples_per_pattern: The maximum number of distinct training candidates for each
            combination of kind and vote pattern, of which there are fewer than a thousand.
    """
    spark = docs.sparkSession
    texts = docs.select(col("text").cast("string"))
    with scratch_scope(spark):
        schema = f"kind string, votes array<int>, vector {SPARSE_VECTOR}"
        candidates = store(map_texts(texts, _apply_labelers, schema))
        accuracies, soft_labels = _fit_soft_labels(candidates)
        labels = broadcast(spark.createDataFrame(soft_labels))
        sample = _sample_candidates(candidates, examples_per_pattern).join(
            labels, ["kind", "votes"]
        )
        target = array(1 - col("chance"), "chance").alias("target")
        examples = store(sample.select("vector", "draw", target))
        negative_weights, positive_weights = _FTRL_SETTINGS.fit(
            examples, classes=2, width=_NUM_FEATURES
        )
    return PersonalDataModel(positive_weights - negative_weights, accuracies)


def _extract_features(candidate: Candidate, votes: list[int]) -> dict[int, float]:
    """Return hashed features and their values, namespaced by kind. Votes are weighted highest."""
    shape = candidate.value
    for pattern, replacement in ((r"[^\W\d_A-Z]+", "a"), ("[A-Z]+", "A"), (r"\d", "9")):
        shape = re.sub(pattern, replacement, shape)
    detail_features = [
        f"shape {shape}",
        f"start {candidate.value[:4]}",
        *(f"before {word}" for word in candidate.before),
        *(f"after {word}" for word in candidate.after),
    ]
    vote_features = [
        f"votes {votes}",
        *(f"{name} {vote}" for name, vote in zip(LABELERS, votes) if vote),
    ]
    features = dict.fromkeys(detail_features, _DETAIL_WEIGHT) | dict.fromkeys(
        vote_features, 1.0
    )
    kind = candidate.span.kind
    return {
        zlib.crc32(f"{kind} {name}".encode()) % _NUM_FEATURES: features[name]
        for name in features
    }


def _apply_labelers(texts: pa.Array, _rows: pa.RecordBatch) -> dict:
    per_row = (
        find_candidates(text, find_identifiers(text)) for text in texts.to_pylist()
    )
    candidates = list(chain.from_iterable(per_row))
    votes = list(map(votes_on, candidates))
    features = list(map(_extract_features, candidates, votes))
    vectors = SparseRows(
        np.fromiter(map(len, features), np.int64),
        np.fromiter(chain.from_iterable(features), np.int64),
        np.fromiter(chain.from_iterable(map(dict.values, features)), np.float64),
    )
    return {
        "kind": pa.array(
            [candidate.span.kind for candidate in candidates], pa.string()
        ),
        "votes": pa.array(votes, _VOTES_TYPE),
        "vector": vectors.to_arrow(),
    }


def _fit_soft_labels(
    candidates: DataFrame,
) -> tuple[dict[str, dict[str, float]], pa.Table]:
    """Estimate labeler accuracies and PII probability (``chance``) by ``kind`` and ``votes``."""
    prior = np.array([labeler.prior_accuracy for labeler in LABELERS.values()])
    pattern_counts = sorted(candidates.groupBy("kind", "votes").count().collect())
    accuracies, labels = {}, []
    for kind, rows in groupby(pattern_counts, itemgetter(0)):
        _, votes, counts = map(np.array, zip(*rows))
        fitted = fit_accuracies(votes, counts, prior)
        accuracies[kind] = dict(zip(LABELERS, fitted.tolist()))
        labels += [
            (kind, *pair)
            for pair in zip(votes.tolist(), compute_posteriors(votes, fitted))
        ]
    label_type = pa.struct(
        {"kind": pa.string(), "votes": _VOTES_TYPE, "chance": pa.float64()}
    )
    return accuracies, pa.Table.from_struct_array(pa.array(labels, label_type))


def _sample_candidates(candidates: DataFrame, limit: int) -> DataFrame:
    """Keep the ``limit`` distinct candidates with the lowest hashes per kind and vote pattern.

    Spark applies the limit before the shuffle.
    """
    hashed = candidates.distinct().withColumn("draw", xxhash64("vector"))
    row_number = F.row_number().over(
        Window.partitionBy("kind", "votes").orderBy("draw")
    )
    return hashed.withColumn("turn", row_number).filter(col("turn") <= limit)
