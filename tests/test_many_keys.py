"""Tests that a run shuffles far fewer rows than its input, even with high-cardinality keys."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, when

from ordermill import ReconciliationError, current_set, run_report
from ordermill.operators import validate
from ordermill.plans import report_run
from ordermill.sinks.csv_files import write_csv
from ordermill.storage.scratch import materialize, materialize_all
from tests.building import raw_orders, collect_sorted
from tests.shuffles import rows_shuffled

ORDER_COUNT = 200


@pytest.fixture
def feed(spark, configure):
    configure({"spark.ordermill.rowsPerSummedPart": ORDER_COUNT // 2})
    unique_keys = (
        {"customer_id": f"c{n:03}", "product_id": f"p{n:03}"}
        for n in range(ORDER_COUNT)
    )
    return materialize(raw_orders(spark, *unique_keys).coalesce(2))


def test_customer_and_product_totals_are_shuffled_in_batches(
    spark, feed, monkeypatch, tmp_path
):
    shuffled_row_counts = []

    def materialize_all_spy(session, summaries, **options):
        shuffled_row_counts.extend(map(rows_shuffled, summaries.values()))
        return materialize_all(session, summaries, **options)

    monkeypatch.setattr(report_run, "materialize_all", materialize_all_spy)
    status = when(col("row_pos") == 1, "pending").otherwise(col("status"))
    write_csv(feed.withColumn("status", status).drop("row_pos"), tmp_path / "export")
    published = run_report(spark, tmp_path / "export", tmp_path / "out").published
    measures = ("order_count", "units_ordered", "gross_revenue", "revenue")
    for dimension in ("customer", "product"):
        expected = [
            (f"{dimension[0]}{n:03}", 1, 2, 15, 15 if n else 0)
            for n in range(ORDER_COUNT)
        ]
        assert (
            collect_sorted(
                published.read(f"{dimension}_summary"), f"{dimension}_id", *measures
            )
            == expected
        )
    assert max(shuffled_row_counts) <= 4


def test_order_ids_are_counted_in_batches(spark, feed, monkeypatch, tmp_path):
    shuffled_row_counts = []

    def materialize_spy(candidates_df, **options):
        shuffled_row_counts.append(rows_shuffled(candidates_df))
        return materialize(candidates_df, **options)

    monkeypatch.setattr(validate, "materialize", materialize_spy)
    run = report_run.prepare_run(feed.replace(f"O{ORDER_COUNT}", " O1", "order_id"))
    rejected = collect_sorted(run.verdicts.quarantine, "row_pos", "rejection_reasons")
    assert rejected == [(ORDER_COUNT, "duplicate_order_id")]
    corrupted_run = replace(
        run, summaries=run.summaries | {"product": run.summaries["product"].limit(1)}
    )
    with pytest.raises(
        ReconciliationError, match=f"order_count: expected {ORDER_COUNT - 1}, got 1;"
    ):
        corrupted_run.publish(tmp_path / "out", report_run.RunMetadata.start("feed"))
    assert current_set(spark, tmp_path / "out") is None
    assert max(shuffled_row_counts) <= 4
