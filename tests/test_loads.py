"""Tests that incremental loads of feeds and corrections match a single full load."""

import pytest

from ordermill import DuplicatePolicy, ReconciliationError, RunSettings
from ordermill.plans.ledger import Ledger
from ordermill.storage.tables import Replace
from tests.building import (
    collect_by_position,
    corrections,
    history,
    raw_orders,
    collect_sorted,
)


def test_detects_duplicates_across_loads(spark, store):
    ledger = Ledger(store)
    first_df = raw_orders(spark, {"order_id": "A"}, {"order_id": "B", "quantity": "0"})
    second_df = raw_orders(
        spark, {"order_id": "A"}, {"order_id": "B"}, {"order_id": "C"}, first_pos=3
    )
    assert ledger.load("first", first_df) and ledger.load("second", second_df)
    assert not ledger.load("first", first_df)
    assert collect_by_position(store.read("quarantine"), "rejection_reasons") == [
        "non_positive_quantity",
        "duplicate_row;duplicate_order_id",
        "duplicate_order_id",
    ]
    assert collect_sorted(store.read("customer_summary")) == [("ann", 2, 4, 3000, 3000)]

    ledger.audit()
    store.load(
        "loss", lambda snapshot: {"orders": Replace(snapshot.read("orders").limit(1))}
    )
    with pytest.raises(ReconciliationError):
        ledger.audit()


def test_correction_releases_quarantined_order_exactly_once(spark, store):
    settings = RunSettings(duplicate_policy=DuplicatePolicy.FIRST_VALID)
    ledger = Ledger(store, settings, summaries=["month"])
    invalid_orders = [
        {"order_id": order_id, "quantity": "0"} for order_id in ("A", "A", "B", None)
    ]
    ledger.load("feed", raw_orders(spark, *invalid_orders, {"order_id": "C"}))
    corrections_df = corrections(
        spark,
        (1, 0, {"quantity": "4"}),
        (2, 0, {"order_id": "B", "country": " "}),
        (3, 0, {"order_id": "C"}),
    )
    for load_id in ("replay", "replay again"):
        ledger.replay_quarantine(load_id, corrections_df)
    assert collect_sorted(store.read("quarantine"), "order_id") == [(None,), ("B",)]
    assert collect_sorted(
        ledger.holds(), "order_id", "rejected_rows", "released", "gross_revenue"
    ) == [
        ("A", 2, True, 30),
        ("B", 1, False, None),
    ]

    ledger.load("later", raw_orders(spark, {"order_id": "A"}, first_pos=9))
    assert collect_sorted(store.read("monthly_summary")) == [
        ("2025-03", 2, 6, 4500, 4500)
    ]
