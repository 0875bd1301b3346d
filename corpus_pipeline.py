"""Five-stage pipeline that builds a training data mix from raw documents.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of the ``documents``,
``labels`` and ``benchmark`` tables, and processes the full output of the previous stage. Every
stage preserves extra columns and returns an empty DataFrame for empty input. Null text is treated
as empty, and rows with a null or duplicate id are evaluated on their own text.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.decontamination import drop_contaminated
from ordermill.llm.frames import materialize_with_cleanup
from ordermill.llm.mixing import mix_sources
from ordermill.llm.personal_data import fit_personal_data_model
from ordermill.llm.queries import build_cyclic_weights, toxicity_model
from ordermill.llm.simhash import drop_near_duplicates
from ordermill.sources.warehouse import Warehouse


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled neighbours."""
    return toxicity_model(spark, docs, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle=4, radius=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    return drop_contaminated(docs, Warehouse(spark, sf_dir).table("benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No rows are dropped."""
    return fit_personal_data_model(docs).redact(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the cyclic source weights 1, 2, 3, 1, ...

    Adds a ``copy`` column that numbers each document's copies. Documents with no words are dropped.
    """
    return mix_sources(docs, build_cyclic_weights(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("pii", redact_personal_data),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, materializing each result in the checkpoint directory."""
    docs = Warehouse(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
