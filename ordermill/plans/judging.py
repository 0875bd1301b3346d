"""Validation and pricing stage shared by all jobs, computed once for multiple outputs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, lit, try_sum, when

from ordermill.model import RowLayout, RunSettings
from ordermill.operators.duplicates import ROW_DIGEST
from ordermill.operators.joins import lookup
from ordermill.operators.pricing import (
    revenue_fits_int64,
    with_revenue_cents,
    with_display_columns,
    drop_cent_columns,
)
from ordermill.operators.rules import is_accepted
from ordermill.operators.validate import accepted_rows, rejected_rows, validate_orders
from ordermill.storage.scratch import materialize

OVERFLOW = "overflow"


@dataclass(frozen=True)
class ValidationResult:
    """A materialized table of validated rows, with revenue in cents for the accepted ones.

    Attributes:
        overflowing: In a batch of runs, the keys of the runs whose units or cents overflow int64.
            Their rows are excluded so that the other runs can still succeed.
    """

    rows: DataFrame
    overflowing: DataFrame | None = None

    @cached_property
    def orders(self) -> DataFrame:
        """The accepted rows with their revenue columns."""
        return with_display_columns(accepted_rows(self.rows))

    @cached_property
    def quarantine(self) -> DataFrame:
        """The rejected rows with their rejection reasons."""
        return drop_cent_columns(rejected_rows(self.rows))


def validate_and_price(
    raw: DataFrame,
    settings: RunSettings,
    layout: RowLayout,
    seen: DataFrame | None = None,
    keep_digests: bool = False,
) -> ValidationResult:
    """Validate and price ``raw`` eagerly. Digests do not compress and are dropped by default."""
    validated = validate_orders(raw, settings, layout, seen, in_place=True).drop(
        "rejection_reasons"
    )
    should_price = (
        when(is_accepted(), revenue_fits_int64()) if layout.run_keys else is_accepted()
    )
    priced = with_revenue_cents(validated, should_price, settings.revenue_statuses)
    rows = materialize(priced if keep_digests else priced.drop(ROW_DIGEST), dense=True)
    return (
        _exclude_overflowing_runs(rows, layout)
        if layout.run_keys
        else ValidationResult(rows)
    )


def mark_overflowing_runs(runs: DataFrame, overflowing: DataFrame) -> DataFrame:
    """Mark the runs in ``overflowing`` as failed by setting their ``outcome`` and ``cause``."""
    failed_runs = overflowing.withColumn("_cause", lit(OVERFLOW))
    outcome = when(isnull("_cause"), col("outcome")).otherwise("input_error")
    return (
        runs.join(failed_runs, overflowing.columns, "left")
        .withColumns({"outcome": outcome, "cause": coalesce("_cause", "cause")})
        .drop("_cause")
    )


def _exclude_overflowing_runs(rows: DataFrame, layout: RowLayout) -> ValidationResult:
    accepted = rows.filter(is_accepted())
    has_overflow = count("gross_revenue_cents") < count("*")
    for name in ("quantity", "gross_revenue_cents"):
        has_overflow |= try_sum(col(name).cast("long")).isNull()
    overflow_flags = accepted.groupBy(*layout.run_keys).agg(
        has_overflow.alias("_overflows")
    )
    failed_runs = materialize(overflow_flags.filter("_overflows"))
    if not failed_runs.isEmpty():
        flagged = lookup(rows, failed_runs, layout.run_keys, spread_by=layout.position)
        rows = materialize(flagged.filter(isnull("_overflows")).drop("_overflows"))
    return ValidationResult(rows, failed_runs.drop("_overflows"))
