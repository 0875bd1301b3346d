"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from ordermill.queries import history, stages, summaries, validation, worklists
from ordermill.sources.warehouse import Warehouse


@pytest.fixture(params=["tiny_data", "medium_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


def test_validation_avoids_windows_broadcasts_and_python_udfs(spark, data, explain):
    plan = explain(Warehouse(spark, data).judged_feed())
    assert not re.search("Window|Broadcast|Python|Cartesian", plan)
    assert len(re.findall(r"Left keys \[1\]: \[row_pos", plan)) == 2


def test_full_rows_shuffle_once_for_validation_and_never_for_order_reasons(
    spark, data, explain
):
    full_row_shuffle = r"\) Exchange\nInput .*product_name"
    assert (
        len(re.findall(full_row_shuffle, explain(Warehouse(spark, data).judged_feed())))
        == 1
    )
    assert not re.search(
        full_row_shuffle, explain(validation.order_reasons(spark, data))
    )


def test_duplicate_order_ids_are_dropped_before_shuffle(spark, data, explain):
    plan = explain(summaries.country_channel_summary(spark, data), "simple")
    assert re.search(
        r"Exchange hashpartitioning\(.*order_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert plan.count("FileScan") == 1
    assert "note" not in explain(stages.accepted_orders(spark, data))


def test_field_rules_need_no_shuffle(spark, data, explain):
    assert "Exchange" not in explain(worklists.rule_missing_country(spark, data))


def test_history_scan_uses_predicate_pushdown_and_column_pruning(spark, data, explain):
    plan = explain(history.pending_order_aging(spark, data))
    assert "EqualTo(status,pending)" in plan
    assert "product_name" not in plan


def test_generated_methods_stay_below_jit_size_limit(spark, data, explain, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    warehouse = Warehouse(spark, data)
    normalized = validation.normalize_orders(spark, data)
    for df in (normalized, warehouse.judged_feed(), warehouse.feed_orders()):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) < 8000
