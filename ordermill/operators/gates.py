"""Data quality gates that check whether a run rejected too many rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from ordermill.functions.numbers import share

_LIMIT_TYPE = "decimal(17,16)"


def passes_gates(
    strict: Column | bool, max_rate: Column | Decimal | float | None
) -> Column:
    """Return whether a run passes both the strict-mode gate and the rejection rate gate.

    The ratio of ``rejected_records`` to ``total_orders`` is compared exactly, so a rate equal to
    ``max_rate`` passes. A null ``max_rate`` disables the rate check.
    """
    rejected = col("rejected_records")
    threshold = lit(max_rate).cast(_LIMIT_TYPE)
    exceeds_threshold = coalesce(rejected > threshold * col("total_orders"), lit(False))
    return ~((lit(strict) & (rejected > 0)) | exceeds_threshold)


def evaluate_rejection_rate(counts: DataFrame, max_rate: Decimal | float) -> DataFrame:
    """Return a run's ``row_counts`` with its unrounded rejection rate, threshold and ``passed``."""
    return counts.select(
        "total_orders",
        "rejected_records",
        share(col("rejected_records"), col("total_orders")).alias("rejection_rate"),
        lit(float(max_rate)).alias("max_rejection_rate"),
        passes_gates(False, max_rate).alias("passed"),
    )
