"""Tests that jobs shuffle only flagged rows when duplicate flags exceed the broadcast limit."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from ordermill import (
    QualityGateError,
    RunSettings,
    current_set,
    run_report,
    run_table_report,
)
from ordermill.errors import ReconciliationError
from ordermill.operators import joins
from ordermill.plans import judging
from ordermill.plans.report_run import RunMetadata, prepare_run
from ordermill.sinks.csv_files import write_csv
from ordermill.storage.scratch import materialize
from tests.building import collect_by_position, raw_orders
from tests.shuffles import (
    PASSTHROUGH_COLUMN,
    REJECTION_REASONS,
    rows_shuffled,
    create_wide_orders_df,
)

UNIQUE_ORDER_COUNT = 200


@pytest.fixture(autouse=True)
def few_rows_shuffled(monkeypatch):
    shuffled_row_counts = []

    def materialize_spy(validated_df, **options):
        shuffled_row_counts.append(rows_shuffled(validated_df))
        return materialize(validated_df, **options)

    monkeypatch.setattr(joins, "_BROADCAST_BITMAPS", 0)
    monkeypatch.setattr(judging, "materialize", materialize_spy)
    yield
    assert max(shuffled_row_counts) <= len(REJECTION_REASONS)


@pytest.fixture
def feed(spark):
    template_df = raw_orders(spark, {PASSTHROUGH_COLUMN: "ring once"}).drop(
        "row_pos", "order_id"
    )
    positions_df = spark.range(5, 5 + UNIQUE_ORDER_COUNT, numPartitions=2).toDF(
        "row_pos"
    )
    unique_orders_df = positions_df.withColumn(
        "order_id", col("row_pos").cast("string")
    ).crossJoin(template_df)
    return materialize(create_wide_orders_df(spark).unionByName(unique_orders_df))


def test_strict_run_shuffles_only_flagged_rows(spark, feed, tmp_path):
    with pytest.raises(QualityGateError):
        run_table_report(feed, tmp_path / "out", settings=RunSettings(strict=True))
    published = current_set(spark, tmp_path / "out")
    assert (
        collect_by_position(published.read("rejected_orders"), "rejection_reasons")
        == REJECTION_REASONS
    )
    assert published.read("cleaned_orders").count() == UNIQUE_ORDER_COUNT + 2


def test_run_on_csv_export_shuffles_only_flagged_rows(spark, feed, tmp_path):
    write_csv(feed.orderBy("row_pos").drop("row_pos"), tmp_path / "export")
    run = run_report(spark, tmp_path / "export", tmp_path / "out")
    assert run.report["valid_orders"] == UNIQUE_ORDER_COUNT + 2
    assert (
        collect_by_position(run.published.read("rejected_orders"), "rejection_reasons")
        == REJECTION_REASONS
    )


def test_run_with_date_detection_shuffles_only_flagged_rows(feed, tmp_path):
    feed = feed.withColumns({"delivery_id": lit(1), "order_date": lit("14.03.2025")})
    settings = RunSettings(detect_dates=True)
    run = run_table_report(
        feed, tmp_path / "out", settings=settings, export_keys=["delivery_id"]
    )
    months = collect_by_position(run.published.read("cleaned_orders"), "order_month")
    assert months == ["2025-03"] * (UNIQUE_ORDER_COUNT + 2)


def test_corrupted_summary_fails_reconciliation(spark, feed, tmp_path):
    run = prepare_run(feed)
    corrupted_run = replace(
        run, summaries=run.summaries | {"month": run.summaries["month"].limit(0)}
    )
    with pytest.raises(
        ReconciliationError,
        match=f"month.order_count: expected {UNIQUE_ORDER_COUNT + 2},",
    ):
        corrupted_run.publish(tmp_path / "out", RunMetadata.start("feed"))
    assert current_set(spark, tmp_path / "out") is None
