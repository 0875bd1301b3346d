"""Tests that duplicate lineage shuffles only rows with duplicate IDs, for any number of such IDs."""

from ordermill.analytics.repeats import trace_duplicate_lineage
from ordermill.operators.sequences import SlicedWindow
from tests.building import raw_orders, collect_sorted
from tests.shuffles import get_formatted_plan


def test_filters_out_unique_ids_without_sort_merge_join(
    spark, as_if_large, monkeypatch
):
    plans, create_window = [], SlicedWindow.of

    def create_window_spy(df, *args):
        plans.append(get_formatted_plan(df))
        return create_window(df, *args)

    monkeypatch.setattr(SlicedWindow, "of", create_window_spy)
    original = {"order_id": "TBD ", "country": None, "delivery_id": 1}
    duplicates = [{"order_id": "TBD", "delivery_id": 2}] * 60
    non_duplicates = [{"delivery_id": 1}, {"order_id": None, "delivery_id": 1}] * 50
    lineage_df = trace_duplicate_lineage(
        raw_orders(spark, original, *duplicates, *non_duplicates)
    )
    assert collect_sorted(lineage_df) == [
        (n, "TBD", 1, n, False, False, "country") for n in range(2, 62)
    ]
    (plan,) = plans
    assert "SortMergeJoin" not in plan
