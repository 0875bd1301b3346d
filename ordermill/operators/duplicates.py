"""Deduplication by order id and by row content, keeping the first occurrence.

A window partitioned by id would send every row with a placeholder id to one task. Instead, the
first position of each key is computed with ``min``, which is partially aggregated on the map side,
and joined back on the position, which is unique. No step is sensitive to key skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, isnull, lit, struct, when, xxhash64

from ordermill.functions.columns import built_once, column
from ordermill.functions.text import digest
from ordermill.model import RowLayout
from ordermill.operators.joins import anti_join, apply_bloom_filter
from ordermill.operators.normalize import FLOAT_TYPES
from ordermill.operators.summing import compute_num_partitions, sum_by

ROW_DIGEST = "row_digest"


def row_digest(raw_df: DataFrame, layout: RowLayout) -> Column:
    """Return a hash of a row's untrimmed fields, used to detect exact duplicates.

    The digest replaces the full row in shuffles and stored state, and is independent of column
    order. Nulls compare equal to each other and to NaN, and -0.0 compares equal to 0.0.
    """
    dtypes = dict(raw_df.dtypes)
    return _digest_fields(
        tuple((name, dtypes[name]) for name in sorted(layout.fields(raw_df)))
    )


def find_duplicate_candidates(
    df: DataFrame, layout: RowLayout, seen: DataFrame | None
) -> DataFrame:
    """Return all rows whose normalized id or digest matches another row or a row in ``seen``.

    The result may include a few false positives. Exact duplicates have the same id or all have a
    null id, so only ids are shuffled, not digests or full rows.
    """
    id_cols = [*layout.run_keys, "order_id"]
    id_counts = sum_by(df, id_cols, {"_uses": lit(1)}, compute_num_partitions(df))
    candidate_ids = id_counts.filter("_uses > 1").select(*id_cols)
    if seen is not None:
        # Duplicates of a row stored with its id match on that id, so only the rest need the digest.
        seen_without_id = seen.filter(isnull("order_id"))
        for history, keys in (
            (seen, id_cols),
            (seen_without_id, [*layout.run_keys, ROW_DIGEST]),
        ):
            seen_candidates = apply_bloom_filter(history, df, keys)
            candidate_ids = candidate_ids.union(
                apply_bloom_filter(df, seen_candidates, keys).select(*id_cols)
            )
    return apply_bloom_filter(df, candidate_ids, id_cols)


def find_first_occurrences(
    df: DataFrame, key: str, layout: RowLayout, seen: DataFrame | None = None
) -> DataFrame:
    """Return the row keys of the first row per run and ``key``, excluding keys in ``seen``."""
    if len(layout.position) == 1:
        # A scalar min can use hash aggregation, whereas a struct min requires a sort.
        min_position = struct(F.min(*layout.position).alias(*layout.position))
    else:
        min_position = F.min(struct(*layout.position))
    keys = [*layout.run_keys, key]
    first_occurrences = df.groupBy(*keys).agg(min_position.alias("earliest"))
    if seen is not None:
        first_occurrences = anti_join(first_occurrences, seen, keys)
    return first_occurrences.select(*layout.run_keys, "earliest.*")


def flag_rows(df: DataFrame, row_keys: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``, which is true for rows that match ``row_keys`` and null otherwise."""
    # Force a sort-merge join. Nearly every row has a key, which is too many to broadcast if Spark
    # underestimates the size, or to hold in a hash table that cannot spill.
    flagged_keys = row_keys.withColumn(flag_col, lit(True)).hint("merge")
    return df.join(flagged_keys, row_keys.columns, "left")


def keep_first(df: DataFrame, keys: list[str], *order_by: Column | str) -> DataFrame:
    """Return the first row of each group in the given sort order.

    Spark also applies the rank limit before the shuffle (``WindowGroupLimit``), so each map task
    emits at most one row per key, regardless of group size.
    """
    # Sort by hash first: sorting is only fast on the key prefix, which ids tend to share.
    row_number = F.row_number().over(
        Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


@built_once
def _digest_fields(field_types: tuple[tuple[str, str], ...]) -> Column:
    def to_canonical_string(value: Column, dtype: str) -> Column:
        if dtype in FLOAT_TYPES:
            value = when(value == 0, 0.0).when(~isnan(value), value)
        return value.cast("string")

    return digest(
        to_canonical_string(column(name), dtype) for name, dtype in field_types
    )
