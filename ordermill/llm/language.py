"""Language identification by logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    broadcast,
    col,
    desc,
    get,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from ordermill.llm.arrays import list_array, struct_array
from ordermill.llm.calibration import fit_temperature, softmax
from ordermill.llm.frames import store
from ordermill.llm.ftrl import Ftrl
from ordermill.llm.ngrams import Ngrams, TfIdf
from ordermill.llm.texts import apply_text_udf
from ordermill.storage.scratch import scratch_scope

UNDETERMINED = "und"
_NGRAM_ORDERS = (1, 2, 3)
_LETTER = r"\p{L}"
_MAX_LANGUAGES = 1000
_CALIBRATE_ON_EVERY = 5
_DRAWS, _OVERDRAW = 1 << 52, 1.25


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one row of mostly zero ``weights`` per entry in ``languages``."""

    languages: list[str]
    tfidf: TfIdf
    weights: np.ndarray
    temperature: float

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for each input row.

        Each text is classified as a whole, and other columns are ignored. Ties go to the language
        whose name sorts first. Texts that are null or contain no letters get ``und`` with score 0,
        as do all texts if the model had no training data.
        """
        prediction = apply_text_udf(
            self._guess, "struct<lang_pred: string, score: double>"
        )
        return docs.select("doc_id", prediction.alias("guess")).select(
            "doc_id", "guess.*"
        )

    def _guess(self, texts: pa.Array) -> pa.Array:
        probabilities = softmax(
            self.tfidf.vectors(texts).dot(self.weights) / self.temperature
        )
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        can_predict = has_letter & (self.weights.size > 0)
        predictions = np.array(self.languages, object)[probabilities.argmax(axis=1)]
        return struct_array(
            lang_pred=pa.array(
                np.where(can_predict, predictions, UNDETERMINED), pa.string()
            ),
            score=np.where(can_predict, probabilities.max(axis=1), 0.0),
        )


def fit_language_model(
    docs: DataFrame,
    examples_per_language: int = 1000,
    max_terms: int = 50_000,
    optimizer: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a classifier on the rows of ``docs`` with a non-null ``lang`` and a letter in ``text``.

    The vocabulary and IDF are fitted on all such rows. The weights are trained on a deterministic
    sample of distinct texts, a fifth of which is held out for temperature calibration.

    Args:
        examples_per_language: Maximum number of texts sampled per language.
        max_terms: Maximum vocabulary size. N-grams with the highest document frequency are kept.
    """
    labelled_docs = docs.select(col("text").cast("string"), col("lang").cast("string"))
    labelled_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    lang_counts = _estimate_distinct_texts(labelled_docs)
    tfidf = _fit_tfidf(labelled_docs, max_terms)
    if not lang_counts:
        return LanguageModel([UNDETERMINED], tfidf, np.zeros((1, 0)), 1.0)
    with scratch_scope(docs.sparkSession):
        sample = _sample_per_language(labelled_docs, lang_counts, examples_per_language)
        is_holdout = col("turn") % _CALIBRATE_ON_EVERY == 0
        examples = store(
            _build_training_examples(
                sample.filter(~is_holdout), tfidf, len(lang_counts)
            )
        )
        weights = optimizer.fit(examples, len(lang_counts), tfidf.ngrams.width)
        temperature = _calibrate_temperature(sample.filter(is_holdout), tfidf, weights)
    return LanguageModel(list(lang_counts), tfidf, weights, temperature)


def _estimate_distinct_texts(labelled_docs: DataFrame) -> dict[str, int]:
    """Return the approximate distinct text count per language, sorted by language name."""
    counts_df = labelled_docs.groupBy("lang").agg(approx_count_distinct("text"))
    lang_counts = counts_df.limit(_MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values")
    return dict(sorted(lang_counts))


def _fit_tfidf(labelled_docs: DataFrame, max_terms: int) -> TfIdf:
    frequencies_df = Ngrams(_NGRAM_ORDERS).document_frequencies(labelled_docs)
    terms, frequencies = (
        frequencies_df.orderBy(desc("documents"), "term")
        .limit(max_terms)
        .toArrow()
        .columns
    )
    ngrams = Ngrams(_NGRAM_ORDERS, terms.to_numpy())
    return TfIdf.from_frequencies(ngrams, frequencies.to_numpy(), labelled_docs.count())


def _sample_per_language(
    labelled_docs: DataFrame, lang_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample the ``limit`` texts with the lowest hashes per language, with their rank in ``turn``.

    A hash threshold prefilters to slightly more than ``limit`` texts; only their hashes are ranked.
    """
    thresholds = [
        _DRAWS * min(1.0, _OVERDRAW * limit / max(count, 1))
        for count in lang_counts.values()
    ]
    hashed_docs = labelled_docs.select(
        "text",
        (array_position(lit(list(lang_counts)), col("lang")) - 1)
        .cast("int")
        .alias("label"),
        pmod(xxhash64("text", "lang"), lit(_DRAWS)).alias("draw"),
    )
    candidates = store(
        hashed_docs.filter(col("draw") < get(lit(thresholds), "label")).distinct()
    )
    hashes = (
        candidates.select("label", "draw").toArrow().sort_by("draw").sort_by("label")
    )
    labels = hashes["label"].to_numpy()
    ranks = np.arange(len(labels)) - np.searchsorted(labels, labels) + 1
    sampled_keys = hashes.append_column("turn", pa.array(ranks)).filter(ranks <= limit)
    return candidates.join(
        broadcast(candidates.sparkSession.createDataFrame(sampled_keys)),
        ["label", "draw"],
    )


def _build_training_examples(
    sample: DataFrame, tfidf: TfIdf, n_classes: int
) -> DataFrame:
    labels = sequence(lit(0), lit(n_classes - 1))
    target = transform(labels, lambda label: (label == col("label")).cast("double"))
    return sample.select(tfidf.column().alias("vector"), target.alias("target"), "draw")


def _calibrate_temperature(
    holdout: DataFrame, tfidf: TfIdf, weights: np.ndarray
) -> float:
    def compute_logits(texts: pa.Array) -> pa.Array:
        logits = tfidf.vectors(texts).dot(weights)
        return list_array(np.full(len(texts), len(weights)), logits.ravel())

    logits, labels = (
        holdout.select(apply_text_udf(compute_logits, "array<double>"), "label")
        .toArrow()
        .columns
    )
    return fit_temperature(
        np.reshape(logits.to_pylist(), (-1, len(weights))), labels.to_numpy()
    )
