"""Text-processing queries over the tables in a data directory, each taking (spark, data_dir).

Large values such as texts are returned as SHA-256 digests, so that runs are cheap to compare.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from ordermill.llm.decontamination import measure_contamination
from ordermill.llm.identifiers import IDENTIFIER_KINDS
from ordermill.llm.language import fit_language_model
from ordermill.llm.mixing import Weights, plan_mix, count_by_source
from ordermill.llm.neighbours import VectorIndex
from ordermill.llm.personal_data import fit_personal_data_model
from ordermill.llm.simhash import find_near_duplicate_groups
from ordermill.llm.substrings import remove_repeated_passages
from ordermill.llm.toxicity import ToxicityModel, fit_toxicity_model
from ordermill.llm.urls import UrlRule, classify_urls
from ordermill.sources.warehouse import Warehouse

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages; return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(_load_documents(spark, data_dir), window=35)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of its validated identifiers."""
    docs = _load_documents(spark, data_dir)
    detections = fit_personal_data_model(docs).find(docs)
    validated_spans = F.filter("spans", lambda span: span["sure"])

    def count_validated(kind: str) -> Column:
        return size(F.filter(validated_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(count_validated(kind).alias(f"n_{kind}") for kind in IDENTIFIER_KINDS),
        sha2(format_spans(validated_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training for evaluation."""
    docs = _load_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = fit_language_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using ``URL_RULES`` or a model trained on them."""
    return classify_urls(Warehouse(spark, data_dir).table("pages"), URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take per document, weighting sources by ``build_cyclic_weights``."""
    docs = _load_documents(spark, data_dir)
    return plan_mix(docs, build_cyclic_weights(docs)).drop("pieces")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th id, excluding itself, with sampled recall."""
    embeddings = Warehouse(spark, data_dir).table("embeddings")
    queries = embeddings.filter(col("vec_id") % 20 == 0)
    result = VectorIndex.build(embeddings).search(queries, k=20)
    return result.neighbours.withColumn("sample_recall", lit(result.recall))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and its near-duplicate group at Hamming radius 4."""
    groups = find_near_duplicate_groups(
        _load_documents(spark, data_dir), shingle=4, radius=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarise the items it matches."""
    benchmark = Warehouse(spark, data_dir).table("benchmark")
    items = array_join(sort_array(col("items").cast("array<string>")), ",")
    return measure_contamination(
        _load_documents(spark, data_dir), benchmark, window=13, one_in=20
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(items, 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the ids of the contributing examples."""
    docs = _load_documents(spark, data_dir)
    scored = toxicity_model(spark, docs, data_dir).score(docs)
    return scored.select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join(col("evidence.doc_id").cast("array<string>"), ",").alias("evidence"),
    )


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` and the labels table, holding out a fifth for evaluation."""
    labels = Warehouse(spark, data_dir).table("labels")
    return fit_toxicity_model(docs, labels.filter(~_in_fold(0, of=5)))


def build_cyclic_weights(docs: DataFrame) -> Weights:
    """Assign the repeating weights 1, 2, 3 to sources in code point order, with null last."""
    return dict(zip(count_by_source(docs), cycle((1, 2, 3))))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).table("documents")


def _in_fold(fold: int, of: int) -> Column:
    """Check if the CRC-32 of the id string modulo ``of`` is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
