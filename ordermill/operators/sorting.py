"""Sort large, wide tables for export.

Spark's row-based shuffle takes several times the bytes of the same data in Parquet. This module
shuffles all rows that a task sends to the same range partition as a single Parquet blob.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from ordermill.operators.parcels import (
    KEY_TYPES,
    to_parquet_bytes,
    coalesce_batches,
    unpack,
)

ROWS_PER_RANGE_SETTING = "spark.ordermill.rowsPerSortedRange"
_DEFAULT_ROWS_PER_RANGE = 250_000
_SAMPLES_PER_RANGE = 100
# Types that round-trip through Parquet unchanged.
_PLAIN_TYPES = {*KEY_TYPES, "boolean", "date", "decimal"}


def sort_rows(
    df: DataFrame, keys: Sequence[str], descending: Collection[str] = ()
) -> DataFrame:
    """Sort a materialized table that is cheap to count. Equivalent to ``df.orderBy(*keys)``.

    Args:
        descending: Keys to sort in descending order, with nulls last.
    """
    sort_order = [desc(key) if key in descending else asc(key) for key in keys]
    types = {name: dtype.partition("(")[0] for name, dtype in df.dtypes}
    is_supported = {types[key] for key in keys} <= KEY_TYPES and set(
        types.values()
    ) <= _PLAIN_TYPES
    rows_per_range = int(
        df.sparkSession.conf.get(ROWS_PER_RANGE_SETTING, str(_DEFAULT_ROWS_PER_RANGE))
    )
    num_ranges = ceil(df.count() / rows_per_range) if is_supported else 0
    if num_ranges < 2:
        return df.orderBy(*sort_order)

    sample = (
        df.select(*keys)
        .sample(min(_SAMPLES_PER_RANGE / rows_per_range, 1.0), seed=0)
        .toArrow()
    )
    bound_positions = np.arange(1, num_ranges) * len(sample) // num_ranges
    bounds = sample.take(_sort_indices(sample, descending)[bound_positions])
    serialize = partial(_serialize_by_range, bounds, descending, df.columns)
    renamed = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    return (
        renamed.mapInArrow(serialize, "range int, parcel binary")
        .repartitionById(num_ranges, "range")
        .mapInArrow(unpack, renamed.schema)
        .toDF(*df.columns)
        .sortWithinPartitions(*sort_order)
    )


def _sort_indices(keys: pa.Table, descending: Collection[str]) -> np.ndarray:
    columns, directions = [], []
    for name, values in zip(keys.column_names, keys.columns):
        # Arrow uses the same null placement for all keys, whereas Spark sorts null as the lowest.
        for sort_column in (
            (values.is_valid(), values) if values.null_count else (values,)
        ):
            columns.append(sort_column)
            directions.append("descending" if name in descending else "ascending")
    names = [f"_{i}" for i in range(len(columns))]
    return pc.sort_indices(
        pa.table(columns, names), list(zip(names, directions))
    ).to_numpy()


def _serialize_by_range(
    bounds: pa.Table,
    descending: Collection[str],
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for table in coalesce_batches(batches):
        keys = table.rename_columns(names).select(bounds.column_names)
        with_bounds = pa.concat_tables([keys, bounds], promote_options="permissive")
        indices = _sort_indices(with_bounds, descending)
        split_points = [-1, *np.flatnonzero(indices >= len(table)), len(indices)]
        for range_id, (lower, upper) in enumerate(pairwise(split_points)):
            if upper > lower + 1:
                blob = to_parquet_bytes(table.take(indices[lower + 1 : upper]))
                yield pa.record_batch(
                    {"range": pa.array([range_id], pa.int32()), "parcel": [blob]}
                )
