"""Shared DataFrame helpers for the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from ordermill.operators.joins import fits_broadcast
from ordermill.storage.paths import SharedPath
from ordermill.storage.scratch import materialize, scratch_folder, scratch_scope

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> Column:
    """Build a composite document key from the ID and a hash of the text.

    The key is never null, so rows with a null or reused ``doc_id`` still get their own results.
    """
    return struct(col("doc_id").alias("id"), xxhash64("text").alias("text_hash"))


def unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def drop_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the single-column DataFrame ``keys`` on ``document_key``."""
    left_key = unused_column_name(docs, "own_key")
    right_key = unused_column_name(docs, "listed_key")
    folder = scratch_folder(docs.sparkSession, "keys")
    keys = store(keys.toDF(right_key), folder).hint(
        "broadcast" if fits_broadcast(folder) else "merge"
    )
    keyed_docs = docs.withColumn(left_key, document_key())
    return keyed_docs.join(keys, col(left_key) == col(right_key), "left_anti").drop(
        left_key
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and, if ``n_chars`` exists, update it for changed rows."""
    temp_col = unused_column_name(docs, "new_text")
    updates = {"text": col(temp_col)}
    if "n_chars" in docs.columns:
        is_changed = col(temp_col) != col("text")
        updates["n_chars"] = when(is_changed, length(temp_col)).otherwise(
            col("n_chars")
        )
    return docs.withColumn(temp_col, text).withColumns(updates).drop(temp_col)


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster ``lower`` when the text is pure ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def store(df: DataFrame, folder: SharedPath | None = None) -> DataFrame:
    """Materialize ``df`` and clean up its shuffle files, which are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, folder)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and drop the intermediate scratch tables it created."""
    folder = scratch_folder(spark, "table")
    with scratch_scope(spark):
        return store(build(), folder)
