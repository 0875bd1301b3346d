"""Reconciliation of summary tables against the control totals of their source orders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from ordermill.errors import ReconciliationError
from ordermill.functions.columns import built_once
from ordermill.functions.numbers import total
from ordermill.operators.summaries import MEASURES, summarize
from ordermill.storage.scratch import persistent_folder, materialize

# One run has at most 16 mismatches, but a batch of runs can have too many for an error message.
_MAX_MISMATCHES_IN_MESSAGE = 160


def control_totals(orders: DataFrame, run_keys: Sequence[str] = ()) -> DataFrame:
    """Return the priced orders' row, unit and cent totals per run, which summaries must match."""
    return summarize(orders, run_keys)


def compare_totals(
    expected: DataFrame,
    summaries: Mapping[str, DataFrame],
    run_keys: Sequence[str] = (),
) -> DataFrame:
    """Return ``expected``, ``actual`` and ``matches`` per run, ``table_name`` and ``metric``.

    The two sides are unioned and aggregated rather than joined, so a run that is missing from
    either side is compared with 0 instead of being dropped.

    Args:
        expected: The ``control_totals`` of the orders.
        summaries: The summary tables as they will be published, keyed by name.
    """
    tagged_dfs = [
        summary.select(*run_keys, *MEASURES, lit(name), lit(True))
        for name, summary in summaries.items()
    ]
    table_names = explode(lit(list(summaries)))
    tagged_dfs.append(expected.select(*run_keys, *MEASURES, table_names, lit(False)))
    unioned = reduce(DataFrame.union, tagged_dfs).toDF(
        *run_keys, *MEASURES, "table_name", "is_actual"
    )
    return (
        unioned.groupBy(*run_keys, "table_name")
        .agg(_expected_and_actual_totals().alias("totals"))
        .select(
            *run_keys,
            "table_name",
            inline("totals").alias("metric", "expected", "actual"),
        )
        .withColumn("matches", col("expected") == col("actual"))
    )


def find_mismatches(comparison: DataFrame) -> DataFrame:
    """Return the mismatched rows of a ``compare_totals`` result, each with a ``message``."""
    message = format_string(
        "%s.%s: expected %d, got %d", "table_name", "metric", "expected", "actual"
    )
    return (
        comparison.filter(~col("matches"))
        .drop("matches")
        .withColumn("message", message)
    )


def require_reconciled(
    expected: DataFrame,
    summaries: Mapping[str, DataFrame],
    run_keys: Sequence[str] = (),
) -> None:
    """Raise a single ``ReconciliationError`` listing the mismatches, if there are any."""
    require_totals_match(compare_totals(expected, summaries, run_keys), run_keys)


def require_totals_match(comparison: DataFrame, run_keys: Sequence[str] = ()) -> None:
    """Raise ``ReconciliationError`` if a ``compare_totals`` result contains mismatches.

    If there are too many to list, they are written to a table whose path is included in the error.
    """
    mismatches = find_mismatches(comparison)
    run_labels = [format_string(f"[{key}=%s]", key) for key in run_keys]
    preview = mismatches.orderBy(*run_keys, "message").limit(
        _MAX_MISMATCHES_IN_MESSAGE + 1
    )
    messages = [
        text
        for (text,) in preview.select(concat_ws(" ", *run_labels, "message")).collect()
    ]
    path = None
    if len(messages) > _MAX_MISMATCHES_IN_MESSAGE:
        path = persistent_folder(mismatches.sparkSession, "mismatches")
        messages[-1] = (
            f"{materialize(mismatches, path).count()} mismatches in all, listed in {path}"
        )
    if messages:
        raise ReconciliationError("; ".join(messages), path and str(path))


@built_once
def _expected_and_actual_totals() -> Column:
    conditions = (~col("is_actual"), col("is_actual"))
    return array(
        *(
            struct(
                lit(metric), *(total(when(cond, col(metric))) for cond in conditions)
            )
            for metric in MEASURES
        )
    )
