"""Category suggestions for product names, based on historical orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    isnotnull,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    when,
)

from ordermill.operators.joins import lookup
from ordermill.operators.report import argmax_label
from ordermill.storage.scratch import materialize

# A token's vote is its purity to this power, so one specific noun outweighs many vague adjectives.
_SHARPNESS = 3
# A match on the full name outweighs all of its individual words combined.
_WHOLE_NAME_WEIGHT = 50.0


def suggest_categories(names: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``seen_in_history`` and ``suggested_category`` to distinct values of ``product_name``.

    A name's tokens are its words and the full name, ignoring case and spacing. Each token votes
    for its dominant category in ``history``. A name with no known tokens falls back to the most
    common category.
    """
    label_counts = materialize(history.groupBy("product_name", "category").count())
    tokens = names.select("product_name", explode(_name_tokens()).alias("clue"))
    predictions = (
        lookup(
            tokens,
            _compute_token_votes(label_counts),
            ["clue"],
            spread_by=["product_name"],
            how="inner",
        )
        .groupBy("product_name", "category")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("product_name")
        .agg(argmax_label("votes", "category").alias("elected"))
    )
    most_common = (
        label_counts.groupBy("category")
        .agg(F.sum("count").alias("orders"))
        .agg(argmax_label("orders", "category"))
    )
    known_names = label_counts.groupBy("product_name").agg(lit(True).alias("seen"))
    return (
        names.join(predictions, "product_name", "left")
        .join(known_names, "product_name", "left")
        .select(
            *names.columns,
            isnotnull("seen").alias("seen_in_history"),
            coalesce("elected", most_common.scalar()).alias("suggested_category"),
        )
    )


def _name_tokens() -> Column:
    """Return the product name's distinct words, plus the full name marked by a leading space."""
    words = regexp_extract_all(lower("product_name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_append(array_distinct(words), concat_ws(" ", lit(""), words))


def _compute_token_votes(label_counts: DataFrame) -> DataFrame:
    # Log-scale the counts so that one best seller cannot dominate the votes of its adjectives.
    support = (
        label_counts.withColumn("clue", explode(_name_tokens()))
        .groupBy("clue", "category")
        .agg(F.sum(log1p("count").cast("decimal(8,4)")).alias("support"))
    )
    purity = F.max("support") / (F.sum("support") + 0.5)
    weight = when(col("clue").startswith(" "), _WHOLE_NAME_WEIGHT).otherwise(1.0)
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    vote = (purity**_SHARPNESS * weight).cast("decimal(12,8)")
    return support.groupBy("clue").agg(
        argmax_label("support", "category").alias("category"), vote.alias("vote")
    )
