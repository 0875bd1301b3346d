"""Metrics for the run report: data quality, revenue and top performers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    explode,
    expr,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    min_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from ordermill.functions.columns import built_once
from ordermill.functions.money import average_amount, to_amount
from ordermill.functions.numbers import rounded_rate, total
from ordermill.operators.rules import (
    FAULT_MASK,
    RULES,
    violates,
    violated_rules,
    is_accepted,
    rule_number,
)

# Maps each top-performer metric to its source summary, ranking measure and label column.
TOP_PERFORMERS = {
    "best_selling_product": ("product", "units_ordered", "product_name"),
    "highest_revenue_product": ("product", "revenue_cents", "product_name"),
    "highest_revenue_customer": ("customer", "revenue_cents", "customer_id"),
}

HEADLINE_METRICS = (
    "total_orders",
    "valid_orders",
    "rejected_records",
    "acceptance_rate",
    "rejection_rate",
    "gross_revenue",
    "total_sales_revenue",
    "recognized_revenue_rate",
    "average_order_value",
    "unique_customers",
    *TOP_PERFORMERS,
)
BREAKDOWNS = ("monthly_revenue", "order_status_distribution", "issue_counts")

REVENUE_SUMS = ("gross_revenue_cents", "revenue_cents", "earning_orders")


def row_counts() -> list[Column]:
    """Return count aggregates over validated rows. A row with multiple violations counts once."""
    return [
        F.count("*").alias("total_orders"),
        count_if(is_accepted()).alias("valid_orders"),
        count_if(~is_accepted()).alias("rejected_records"),
    ]


def quality_rates() -> dict[str, Column]:
    """Return the acceptance and rejection rates, derived from ``row_counts``."""
    return {
        "acceptance_rate": rounded_rate(col("valid_orders"), col("total_orders")),
        "rejection_rate": rounded_rate(col("rejected_records"), col("total_orders")),
    }


def revenue_sums() -> list[Column]:
    """Return aggregates over priced orders. Zero-revenue orders are excluded from the average."""
    return [
        total("gross_revenue_cents").alias("gross_revenue_cents"),
        total("revenue_cents").alias("revenue_cents"),
        count_if(col("revenue_cents") > 0).alias("earning_orders"),
    ]


def revenue_metrics() -> dict[str, Column]:
    """Return the total and average revenue metrics, derived from ``revenue_sums``."""
    gross, revenue, revenue_order_count = map(col, REVENUE_SUMS)
    return {
        "gross_revenue": to_amount(gross),
        "total_sales_revenue": to_amount(revenue),
        "recognized_revenue_rate": rounded_rate(revenue, gross),
        "average_order_value": average_amount(revenue, revenue_order_count),
    }


def argmax_label(measure: str, label: str) -> Column:
    """Return an aggregate for the label with the largest measure. Ties use the smallest label."""
    return min_by(label, struct(-col(measure), label))


def get_top_performers(summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``leader``, ``label`` and ``leading_value`` for each entry in ``TOP_PERFORMERS``."""
    top_performer_dfs = (
        summaries[summary].agg(
            lit(metric).alias("leader"),
            argmax_label(measure, label).alias("label"),
            F.max(measure).alias("leading_value"),
        )
        for metric, (summary, measure, label) in TOP_PERFORMERS.items()
    )
    return reduce(DataFrame.unionByName, top_performer_dfs)


def issue_counts(validated_df: DataFrame) -> DataFrame:
    """Count the rows that violate each rule, omitting rules with no violations."""
    return (
        validated_df.groupBy(FAULT_MASK)
        .count()
        .select(explode(violated_rules()).alias("rule_name"), "count")
        .groupBy("rule_name", rule_number(col("rule_name")).alias("rule_no"))
        .agg(F.sum("count").alias("row_count"))
    )


def monthly_revenue() -> Column:
    """Aggregate the monthly summary into a map from month to revenue, in chronological order."""
    entries = collect_list(struct("order_month", to_amount("revenue_cents")))
    return map_from_entries(sort_array(entries)).alias("monthly_revenue")


def compute_run_metrics(
    validated_df: DataFrame,
    summaries: Mapping[str, DataFrame],
    run_keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per run with its ``HEADLINE_METRICS`` and ``BREAKDOWNS``.

    Args:
        validated_df: All rows with their validation results. Accepted rows must have their cent
            columns populated.
    """
    # Rejected rows form a single group with a null status, so each run has only a few groups.
    accepted_status = when(is_accepted(), col("status")).alias("status")
    status_totals = validated_df.groupBy(*run_keys, accepted_status).agg(
        *_run_aggregates()
    )
    sections = [
        df.groupBy(*run_keys).agg(*_section_aggregates()[name])
        for name, df in {"tallies": status_totals, **summaries}.items()
        if name in _section_aggregates()
    ]
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sections)
    metric_cols = [name for name in unioned.columns if name not in run_keys]
    return (
        unioned.groupBy(*run_keys)
        .agg(*(expr(f"any_value({name}, true) AS {name}") for name in metric_cols))
        .withColumns(_derived_metrics())
        .select(*run_keys, *HEADLINE_METRICS, *BREAKDOWNS)
    )


@built_once
def _run_aggregates() -> list[Column]:
    violation_counts = [count_if(violates(rule)).alias(rule) for rule in RULES]
    return [*row_counts(), *revenue_sums(), *violation_counts]


@built_once
def _section_aggregates() -> dict[str, list[Column]]:
    """Return the report's aggregate expressions for the per-status totals and for each summary."""
    order_count = col("valid_orders")
    ranked = sort_array(
        collect_list(when(order_count > 0, struct(-order_count, "status", order_count)))
    )
    status_counts = map_from_arrays(ranked["status"], ranked["valid_orders"])
    violation_counts = map_from_arrays(lit(list(RULES)), array(*map(F.sum, RULES)))
    sum_cols = ("total_orders", "valid_orders", "rejected_records", *REVENUE_SUMS)
    sections = {
        "tallies": [
            *(total(name).alias(name) for name in sum_cols),
            status_counts.alias("order_status_distribution"),
            map_filter(violation_counts, lambda _rule, count: count > 0).alias(
                "issue_counts"
            ),
        ],
        "customer": [F.count("*").alias("unique_customers")],
        "product": [],
        "month": [monthly_revenue()],
    }
    for metric, (summary, measure, label) in TOP_PERFORMERS.items():
        sections[summary].append(argmax_label(measure, label).alias(metric))
    return sections


@built_once
def _derived_metrics() -> dict[str, Column]:
    # A run whose rows were all rejected appears in no summary, so these metrics need defaults.
    defaults = {
        "unique_customers": zeroifnull("unique_customers"),
        "monthly_revenue": coalesce("monthly_revenue", create_map()),
    }
    return quality_rates() | revenue_metrics() | defaults
