"""Sum large tables by high-cardinality keys, such as customer ids.

Map-side aggregation becomes less effective as key cardinality grows, until Spark shuffles a partial
sum for nearly every row. This module shuffles all partial sums that a task sends to the same
partition as a single Parquet blob.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64, zeroifnull

from ordermill.functions.columns import column
from ordermill.functions.numbers import total
from ordermill.operators.parcels import (
    KEY_TYPES,
    to_parquet_bytes,
    coalesce_batches,
    unpack,
)

ROWS_PER_PARTITION_SETTING = "spark.ordermill.rowsPerSummedPart"
_DEFAULT_ROWS_PER_PARTITION = 500_000
# Arrow's integer sums wrap on overflow. Decimal sums fail instead when Spark casts them back.
_SUM_PRECISION = 38


def compute_num_partitions(df: DataFrame) -> int:
    """Return the number of partitions ``df`` needs at the configured rows per partition."""
    target_size = int(
        df.sparkSession.conf.get(
            ROWS_PER_PARTITION_SETTING, str(_DEFAULT_ROWS_PER_PARTITION)
        )
    )
    return ceil(df.count() / target_size)


def sum_by(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    num_partitions: int,
) -> DataFrame:
    """Compute the ``total`` of each integer measure, grouped by ``keys``. Null keys form a group.

    Args:
        num_partitions: The result of ``compute_num_partitions(df)``. Hot keys do not cause skew,
            since their rows are pre-aggregated before the shuffle.
    """
    types = [dtype for _, dtype in df.select(*map(column, keys)).dtypes]
    if num_partitions < 2 or not set(types) <= KEY_TYPES:
        totals = (total(expr).alias(name) for name, expr in measures.items())
        return df.groupBy(*map(column, keys)).agg(*totals)

    names = [f"_{i}" for i in range(len(keys) + len(measures))]
    key_names = names[: len(keys)]
    measure_names = names[len(keys) :]
    types += [f"decimal({_SUM_PRECISION},0)"] * len(measures)
    partition_id = pmod(xxhash64(*map(column, keys)), lit(num_partitions)).cast("int")
    return (
        df.select(
            partition_id,
            *map(column, keys),
            *(expr.cast("long") for expr in measures.values()),
        )
        .toDF("part", *names)
        .mapInArrow(
            partial(_serialize_partial_sums, key_names), "part int, parcel binary"
        )
        .repartitionById(num_partitions, "part")
        .mapInArrow(
            partial(_merge_partial_sums, key_names),
            ", ".join(map(" ".join, zip(names, types))),
        )
        .select(
            *key_names, *(zeroifnull(col(name).cast("long")) for name in measure_names)
        )
        .toDF(*keys, *measures)
    )


def _sum_arrow_table(table: pa.Table, keys: list[str]) -> pa.Table:
    measure_names = table.column_names[len(keys) :]
    decimal_columns = (
        table[name].cast(pa.decimal128(_SUM_PRECISION)) for name in measure_names
    )
    widened = pa.table(
        [*table.select(keys).columns, *decimal_columns], table.column_names
    )
    sums = widened.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in measure_names]
    )
    sums = sums.rename_columns({f"{name}_sum": name for name in measure_names})
    return sums.select(table.column_names)


def _serialize_partial_sums(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    group_keys = ["part", *keys]
    for table in coalesce_batches(batches):
        partial_sums = _sum_arrow_table(table, group_keys).combine_chunks()
        partial_sums = partial_sums.sort_by(
            [(name, "ascending") for name in group_keys]
        )
        partition_ids, offsets = np.unique(
            partial_sums["part"].to_numpy(), return_index=True
        )
        payload, bounds = partial_sums.drop_columns("part"), pairwise(
            [*offsets, len(partial_sums)]
        )
        blobs = [to_parquet_bytes(payload[start:end]) for start, end in bounds]
        yield pa.record_batch(
            {"part": partition_ids, "parcel": pa.array(blobs, pa.binary())}
        )


def _merge_partial_sums(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if partial_sums := list(unpack(batches)):
        yield from _sum_arrow_table(
            pa.Table.from_batches(partial_sums), keys
        ).to_batches()
