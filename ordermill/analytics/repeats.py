"""Trace duplicates in a feed to their source. Rows must have ``row_pos`` and ``delivery_id``."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from ordermill.functions.text import clean_text
from ordermill.model import (
    DEFAULT_SETTINGS,
    ORDER_FIELDS,
    DuplicatePolicy,
    RowLayout,
    RunSettings,
)
from ordermill.operators.duplicates import (
    ROW_DIGEST,
    find_first_occurrences,
    flag_rows,
    row_digest,
)
from ordermill.operators.joins import lookup, apply_bloom_filter
from ordermill.operators.rules import is_accepted
from ordermill.operators.sequences import First, RunningSum, SlicedWindow
from ordermill.operators.validate import check_fields, validate_orders
from ordermill.storage.scratch import materialize


def flag_rescued_rows(
    raw: DataFrame, layout: RowLayout, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate with ``FIRST_VALID`` and flag rows only ``FIRST_SEEN`` rejects as ``rescued``."""
    first_valid_settings = replace(
        settings, duplicate_policy=DuplicatePolicy.FIRST_VALID
    )
    first_seen = find_first_occurrences(_with_clean_id(raw), "order_id", layout)
    return (
        flag_rows(
            validate_orders(raw, first_valid_settings, layout),
            first_seen,
            "_seen_first",
        )
        .withColumn("rescued", is_accepted() & isnull("_seen_first"))
        .drop("_seen_first")
    )


def trace_duplicate_lineage(
    raw: DataFrame, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Link each duplicate of an order id to its first occurrence and list the changed fields.

    Fields are compared after normalisation, so formatting-only differences are not reported.
    """
    rows = _with_clean_id(raw.select("row_pos", "delivery_id", *ORDER_FIELDS))
    rows = rows.filter(isnotnull("order_id"))
    duplicate_ids = rows.groupBy("order_id").count().filter(col("count") > 1)
    # Bloom filter false positives are first occurrences, so they are filtered out below.
    candidates = apply_bloom_filter(rows, duplicate_ids, ["order_id"])
    diff_cols = [name for name in ORDER_FIELDS if name != "order_id"]
    row_struct = struct(
        "row_pos", "delivery_id", is_accepted().alias("accepted"), *diff_cols
    )
    lineage = SlicedWindow.of(
        check_fields(candidates, settings), ["order_id"], "row_pos"
    ).scan(occurrence=RunningSum(lit(1)), first=First(row_struct))
    changes = (
        when(~col(name).eqNullSafe(col("first")[name]), name) for name in diff_cols
    )
    return lineage.rows.filter(col("occurrence") > 1).select(
        "row_pos",
        "order_id",
        col("first.row_pos").alias("first_row_pos"),
        "occurrence",
        col("first.accepted").alias("first_accepted"),
        (col("delivery_id") == col("first.delivery_id")).alias("same_delivery"),
        concat_ws(";", *changes).alias("changed_fields"),
    )


def find_resent_deliveries(raw: DataFrame, layout: RowLayout) -> DataFrame:
    """Find deliveries in which more than half the rows duplicate a single other delivery.

    Each row is matched only to the first row with the same digest, not to all its duplicates.
    """
    digests = materialize(
        raw.groupBy("delivery_id", row_digest(raw, layout).alias(ROW_DIGEST)).agg(
            count("*").alias("rows"), F.min("row_pos").alias("first")
        )
    )
    shared_digests = (
        digests.groupBy(ROW_DIGEST)
        .agg(
            min_by("delivery_id", "first").alias("source_delivery_id"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1)
    )
    overlaps = (
        lookup(
            digests,
            shared_digests,
            [ROW_DIGEST],
            spread_by=["delivery_id"],
            how="inner",
        )
        .filter(col("delivery_id") != col("source_delivery_id"))
        .groupBy("delivery_id", "source_delivery_id")
        .agg(F.sum("rows").alias("repeated_rows"))
    )
    sizes = digests.groupBy("delivery_id").agg(F.sum("rows").alias("total_rows"))
    duplicate_count = col("repeated_rows")
    resent = overlaps.join(sizes, "delivery_id").filter(
        duplicate_count * 2 > col("total_rows")
    )
    source_sizes = sizes.toDF("source_delivery_id", "source_rows")
    is_full_copy = (duplicate_count == col("total_rows")) & (
        duplicate_count == col("source_rows")
    )
    return lookup(
        resent, source_sizes, ["source_delivery_id"], spread_by=["delivery_id"]
    ).select(
        "delivery_id",
        "source_delivery_id",
        "total_rows",
        duplicate_count,
        "source_rows",
        is_full_copy.alias("full_copy"),
    )


def _with_clean_id(raw: DataFrame) -> DataFrame:
    return raw.withColumn("order_id", clean_text(col("order_id")))
