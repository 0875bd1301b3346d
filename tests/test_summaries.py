"""Tests for summaries, reconciliation, report metrics and quality gates."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from ordermill import ReconciliationError
from ordermill.operators.gates import passes_gates
from ordermill.operators.profiles import totals_by_profile
from ordermill.operators.reconcile import (
    compare_totals,
    control_totals,
    require_reconciled,
)
from ordermill.operators.report import get_top_performers, revenue_metrics, revenue_sums
from ordermill.operators.summaries import (
    build_summaries,
    format_for_export,
    refresh_summary,
    summarize,
)
from tests.building import priced_orders, raw_orders, collect_sorted, table


def test_non_revenue_orders_are_counted_but_add_no_recognized_revenue(spark):
    orders = priced_orders(
        spark, {}, {"status": "pending"}, {"status": "cancelled", "country": None}
    )
    summary = summarize(orders, ["country"])
    assert collect_sorted(summary) == [(None, 1, 2, 1500, 0), ("NL", 2, 4, 3000, 1500)]


def test_summarize_counts_distinct_order_ids_when_ids_may_repeat(spark):
    orders = priced_orders(spark, {"order_id": "X"}, {"order_id": "X"})
    assert collect_sorted(summarize(orders, [], ids_may_repeat=True)) == [
        (1, 4, 3000, 3000)
    ]


def test_ties_sort_descending_in_export_but_top_performer_uses_smallest_label(spark):
    summaries = build_summaries(
        priced_orders(
            spark,
            {"customer_id": "ann"},
            {"customer_id": "bob"},
            {
                "customer_id": "cy",
                "product_name": "Whisk",
                "quantity": 9,
                "status": "cancelled",
            },
        )
    )
    export_rows = format_for_export("customer", summaries["customer"]).collect()
    assert [row.customer_id for row in export_rows] == ["bob", "ann", "cy"]
    assert collect_sorted(get_top_performers(summaries)) == [
        ("best_selling_product", "Whisk", 9),
        ("highest_revenue_customer", "ann", 1500),
        ("highest_revenue_product", "Kettle", 3000),
    ]


def test_average_order_value_excludes_free_orders_and_rounds_half_to_even(spark):
    prices = map(Decimal, ("0.02", "0.03", "0.00"))
    orders = priced_orders(
        spark, *({"quantity": 1, "unit_price": price} for price in prices)
    )
    metrics = orders.agg(*revenue_sums()).withColumns(revenue_metrics())
    assert metrics.first().average_order_value == Decimal("0.02")


def test_refresh_summary_drops_empty_groups(spark):
    old_orders = priced_orders(spark, {"customer_id": "ann"})
    new_orders = priced_orders(spark, {"customer_id": "bob"})
    refreshed = refresh_summary(
        summarize(old_orders, ["customer_id"]),
        ["customer_id"],
        new_orders,
        removed=old_orders,
    )
    assert collect_sorted(refreshed) == [("bob", 1, 2, 1500, 1500)]


def test_empty_input_reconciles_with_zero_totals(spark):
    orders = priced_orders(spark)
    comparison = compare_totals(control_totals(orders), build_summaries(orders))
    assert (
        collect_sorted(comparison, "expected", "actual", "matches")
        == [(0, 0, True)] * 16
    )


def test_reconciliation_error_lists_every_mismatch(spark):
    orders = priced_orders(spark, {}, {"status": "pending"})
    summaries = build_summaries(orders)
    summaries["customer"] = summaries["customer"].withColumn("revenue_cents", lit(1501))
    summaries["month"] = summaries["month"].withColumn("order_count", lit(1))
    with pytest.raises(ReconciliationError) as exc_info:
        require_reconciled(control_totals(orders), summaries)
    assert str(exc_info.value) == (
        "customer.revenue_cents: expected 1500, got 1501; month.order_count: expected 2, got 1"
    )


def test_reconciliation_detects_run_missing_from_summary(spark):
    orders = priced_orders(spark, {"delivery_id": 1}, {"delivery_id": 2})
    run_keys = ["delivery_id"]
    summaries = build_summaries(orders, run_keys)
    summaries["product"] = summaries["product"].filter("delivery_id = 1")
    with pytest.raises(
        ReconciliationError, match=r"\[delivery_id=2\] product.order_count"
    ):
        require_reconciled(control_totals(orders, run_keys), summaries, run_keys)


def test_rejection_rate_equal_to_threshold_passes_quality_gate(spark):
    runs = table(
        spark, "rejected_records long, total_orders long", [(0, 10), (3, 10), (4, 13)]
    )
    gates = [
        passes_gates(False, None),
        passes_gates(False, 0.3),
        passes_gates(True, 0.9),
    ]
    gate_results = list(map(tuple, runs.select(*gates).collect()))
    assert gate_results == [
        (True, True, True),
        (True, True, False),
        (True, False, False),
    ]


def test_totals_by_profile_handles_null_empty_and_duplicate_statuses(spark):
    raw = raw_orders(
        spark, {}, {"status": "lost"}, {"status": None}, {"order_id": "O1"}
    )
    profiles = table(
        spark,
        "profile_id long, supported_statuses array<string>, revenue_statuses array<string>",
        [
            (1, None, None),
            (2, [], None),
            (3, ["lost", "lost", None], ["completed", None]),
        ],
    )
    totals = totals_by_profile(raw, profiles)
    metrics = collect_sorted(
        totals, "profile_id", "valid_orders", "rejected_records", "total_sales_revenue"
    )
    assert metrics == [(1, 1, 3, 15), (2, 0, 4, 0), (3, 1, 3, 0)]
