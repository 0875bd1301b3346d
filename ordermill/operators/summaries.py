"""Order counts, units and revenue per customer, product, category, month or any other keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    lit,
    when,
)

from ordermill.functions.columns import built_once, column
from ordermill.functions.money import to_amount
from ordermill.functions.numbers import total
from ordermill.operators.pricing import CENT_COLUMNS, drop_cent_columns
from ordermill.operators.sorting import sort_rows
from ordermill.operators.summing import compute_num_partitions, sum_by

MEASURES = ("order_count", "units_ordered", "gross_revenue_cents", "revenue_cents")


@dataclass(frozen=True)
class SummarySpec:
    """The artifact name, grouping keys and sort order of a report summary.

    Attributes:
        grows: Whether key cardinality keeps growing with the number of orders.
    """

    artifact: str
    keys: tuple[str, ...]
    best_first: bool = True
    grows: bool = False

    def sort_keys(self) -> tuple[str, ...]:
        """Return the column names used by ``sort_order``."""
        return ("revenue_cents", *self.keys) if self.best_first else self.keys

    def sort_order(self) -> list[Column]:
        """Return revenue then keys descending if ``best_first``, otherwise keys ascending."""
        return list(map(desc if self.best_first else asc, self.sort_keys()))


SUMMARIES = {
    "customer": SummarySpec("customer_summary", ("customer_id",), grows=True),
    "product": SummarySpec(
        "product_summary", ("product_id", "product_name", "category"), grows=True
    ),
    "category": SummarySpec("category_summary", ("category",)),
    "month": SummarySpec("monthly_summary", ("order_month",), best_first=False),
}


def summarize(
    orders: DataFrame, keys: Sequence[str], ids_may_repeat: bool = False
) -> DataFrame:
    """Aggregate priced orders by ``keys`` into the four ``MEASURES``. Null keys form a group.

    Without keys, the result is one row of grand totals, which are 0 if there are no orders.

    Args:
        ids_may_repeat: Count distinct order ids, at the cost of an extra shuffle. Ids are unique
            after validation, so a row count is normally enough.
    """
    return orders.groupBy(*map(column, keys)).agg(*_order_aggregates(ids_may_repeat))


def build_summaries(
    orders: DataFrame, run_keys: Sequence[str] = (), stored: bool = False
) -> dict[str, DataFrame]:
    """Build the four ``SUMMARIES`` from priced orders, for each run.

    Args:
        stored: Whether ``orders`` is materialized and cheap to count, which allows large inputs
            to use the Parquet-batched shuffle of ``sum_by``.
    """
    num_partitions = compute_num_partitions(orders) if stored else 1

    def build_summary(spec: SummarySpec) -> DataFrame:
        keys = [*run_keys, *spec.keys]
        if spec.grows and num_partitions > 1:
            return sum_by(orders, keys, _measure_inputs(), num_partitions)
        return summarize(orders, keys)

    return {name: build_summary(spec) for name, spec in SUMMARIES.items()}


def refresh_summary(
    stored: DataFrame | None,
    keys: Sequence[str],
    added: DataFrame,
    removed: DataFrame | None = None,
) -> DataFrame:
    """Update a stored summary with added and removed priced orders, dropping empty groups."""
    subtotals = summarize(added, keys)
    if removed is not None:
        negated = {name: -col(name) for name in MEASURES}
        subtotals = subtotals.unionByName(summarize(removed, keys).withColumns(negated))
    if stored is not None:
        subtotals = subtotals.unionByName(stored)
    return (
        subtotals.groupBy(*keys).agg(*_sum_measures()).filter(col("order_count") != 0)
    )


def diff_summaries(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the groups that were added, removed or changed between two versions of a summary.

    Each row has the ``change_kind``, the new measures, and the order count and revenue deltas.
    """
    previous = before.withColumnsRenamed({name: f"was_{name}" for name in MEASURES})
    deltas = {name: col(name) - col(f"was_{name}") for name in MEASURES}
    change_kind = (
        when(col("was_order_count") == 0, "added")
        .when(col("order_count") == 0, "removed")
        .otherwise("changed")
    )
    return (
        after.join(previous, list(keys), "full")
        .fillna(0, [f"{prefix}{name}" for prefix in ("", "was_") for name in MEASURES])
        .filter(greatest(*(delta != 0 for delta in deltas.values())))
        .select(
            *keys,
            change_kind.alias("change_kind"),
            "order_count",
            "units_ordered",
            to_amount("gross_revenue_cents").alias("gross_revenue"),
            to_amount("revenue_cents").alias("revenue"),
            deltas["order_count"].alias("order_count_change"),
            to_amount(deltas["revenue_cents"]).alias("revenue_change"),
        )
    )


def with_amounts(summary: DataFrame) -> DataFrame:
    """Replace a summary's cent columns with ``gross_revenue`` and ``revenue`` amounts."""
    amounts = {
        name: to_amount(f"{name}_cents") for name in ("gross_revenue", "revenue")
    }
    return drop_cent_columns(summary.withColumns(amounts))


def format_for_export(
    name: str, summary: DataFrame, run_keys: Sequence[str] = (), stored: bool = False
) -> DataFrame:
    """Sort ``summary`` as specified by ``SUMMARIES[name]`` and convert cents to amounts.

    Args:
        stored: Whether ``summary`` is materialized and cheap to re-read, which allows a large one
            to use the Parquet-batched shuffle of ``sort_rows``.
    """
    spec = SUMMARIES[name]
    if not stored:
        return with_amounts(summary.orderBy(*run_keys, *spec.sort_order()))
    keys = spec.sort_keys()
    return with_amounts(
        sort_rows(summary, [*run_keys, *keys], keys if spec.best_first else ())
    )


@built_once
def _order_aggregates(ids_may_repeat: bool) -> list[Column]:
    return [
        (count_distinct("order_id") if ids_may_repeat else count("*")).alias(
            "order_count"
        ),
        total("quantity").alias("units_ordered"),
        total("gross_revenue_cents").alias("gross_revenue_cents"),
        total("revenue_cents").alias("revenue_cents"),
    ]


@built_once
def _measure_inputs() -> dict[str, Column]:
    return dict(zip(MEASURES, [lit(1), *map(col, ("quantity", *CENT_COLUMNS))]))


@built_once
def _sum_measures() -> list[Column]:
    return [total(name).alias(name) for name in MEASURES]
