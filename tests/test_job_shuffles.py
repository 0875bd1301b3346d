"""Tests that jobs which validate a feed do not shuffle its full-width rows individually."""

from dataclasses import replace

import pytest

from ordermill import (
    QualityGateError,
    ReconciliationError,
    RunSettings,
    current_set,
    run_report,
    run_table_report,
)
from ordermill.operators.sorting import ROWS_PER_RANGE_SETTING
from ordermill.plans.ledger import Ledger
from ordermill.plans.report_run import RunMetadata, prepare_run
from ordermill.sinks.csv_files import write_csv
from tests.building import (
    collect_by_position,
    corrections,
    history,
    collect_sorted,
    table,
)
from tests.shuffles import (
    REJECTION_REASONS,
    create_wide_orders_df,
    without_wide_shuffles,
)

REPEATED_ORDER_REASONS = ["duplicate_row;duplicate_order_id"] * 3 + [
    ";".join(REJECTION_REASONS)
]


@pytest.fixture(autouse=True)
def narrow_shuffles_only(configure):
    configure({ROWS_PER_RANGE_SETTING: 1})
    with without_wide_shuffles("parquet", "csv"):
        yield


@pytest.fixture
def export(spark, tmp_path):
    write_csv(create_wide_orders_df(spark).drop("row_pos"), tmp_path / "export")
    return tmp_path / "export"


def test_report_run_avoids_wide_row_shuffles(spark, export, tmp_path):
    run_report(spark, export, tmp_path / "out")
    part_files = sorted(tmp_path.glob("out/sets/*/cleaned_orders/part-*"))
    records = [
        line
        for part_file in part_files
        for line in part_file.read_text().splitlines()[1:]
    ]
    assert [record[:3] for record in records] == ["1,A", "3,C"]


def test_strict_run_avoids_wide_row_shuffles(spark, export, tmp_path):
    with pytest.raises(QualityGateError):
        run_report(spark, export, tmp_path / "out", settings=RunSettings(strict=True))
    rejected_df = current_set(spark, tmp_path / "out").read("rejected_orders")
    assert collect_by_position(rejected_df, "rejection_reasons") == REJECTION_REASONS


def test_ledger_loads_avoid_wide_row_shuffles(spark, store):
    for first_pos in (1, 5):
        Ledger(store, summaries=()).load(
            f"from {first_pos}", create_wide_orders_df(spark, first_pos)
        )
    assert (
        collect_by_position(store.read("quarantine"), "rejection_reasons")
        == REJECTION_REASONS + REPEATED_ORDER_REASONS
    )


def test_date_detection_avoids_wide_row_shuffles(spark, tmp_path):
    feed_df = create_wide_orders_df(spark, delivery_id=1, order_date="14.03.2025")
    settings = RunSettings(detect_dates=True)
    run = run_table_report(
        feed_df, tmp_path / "out", settings=settings, export_keys=["delivery_id"]
    )
    assert (
        collect_by_position(run.published.read("cleaned_orders"), "order_month")
        == ["2025-03"] * 2
    )


def test_publish_and_failed_reconciliation_avoid_wide_row_shuffles(spark, tmp_path):
    run = prepare_run(create_wide_orders_df(spark))
    published = run.publish(tmp_path / "out", RunMetadata.start("feed"))
    corrupted_run = replace(
        run, summaries=run.summaries | {"month": run.summaries["month"].limit(0)}
    )
    with pytest.raises(ReconciliationError):
        corrupted_run.publish(tmp_path / "out", RunMetadata.start("feed"))
    assert current_set(spark, tmp_path / "out") == published


def test_quarantine_replay_avoids_wide_row_shuffles(spark, store):
    ledger = Ledger(store, summaries=())
    ledger.load("feed", create_wide_orders_df(spark))
    ledger.replay_quarantine("fixes", corrections(spark, (1, 0, {"order_id": "B"})))
    assert collect_sorted(ledger.holds(), "order_id", "released") == [("B", True)]
