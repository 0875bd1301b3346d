"""Tests for options and edge cases of end-to-end runs, with hand-computed expected results."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import array, lit

from ordermill import (
    ExportError,
    ReconciliationError,
    ReportFolder,
    RunSettings,
    current_set,
    run_report,
)
from ordermill.__main__ import main
from ordermill.operators.reconcile import require_reconciled
from ordermill.operators.summaries import MEASURES, build_summaries
from ordermill.operators.validate import accept_orders, accepted_rows, validate_orders
from ordermill.queries import runs, summaries
from ordermill.sinks.report_set import publish
from tests.building import (
    HEADER,
    collect_by_position,
    csv_bytes,
    raw_orders,
    csv_record,
    collect_sorted,
    table,
)


def test_sample_quarter_matches_expected_totals(spark, tmp_path):
    orders = [
        ("01", "01-05", "ann", "2", "24.99", "Completed"),
        ("02", "01-09", "bob", "1", "79.50", "SHIPPED"),
        ("03", "01-20", "ann", "1", "42.00", "pending"),
        ("04", "02-02", "cy", "3", "12.25", "completed"),
        ("05", "02-03", "", "1", "5", "completed"),
        ("06", "soon", "di", "1", "5", "completed"),
        ("07", "02-05", "di", "0", "5", "completed"),
        ("08", "02-06", "di", "-1", "5", "completed"),
        ("09", "02-07", "di", "1", "-39.99", "completed"),
        ("10", "03-01", "di", "1", "5", "RETURNED"),
        ("11", "03-02", "ed", "2", "48.00", "cancelled"),
        ("12", "03-03", "bob", "2", "54.90", "completed"),
        ("12", "03-04", "bob", "1", "54.90", "completed"),
        *[("13", "03-05", "flo", "5", "12.25", "shipped")] * 2,
    ]
    records = (
        f"{order_id},2026-{day},{customer_id},p1,Kettle,Kitchen,{quantity},{price},NL,{status}"
        for order_id, day, customer_id, quantity, price, status in orders
    )
    (tmp_path / "orders.csv").write_bytes(csv_bytes(HEADER, *records))
    result = run_report(spark, tmp_path / "orders.csv", tmp_path / "out")
    expected = {
        "valid_orders": 7,
        "rejected_records": 8,
        "acceptance_rate": 0.4667,
        "gross_revenue": Decimal("475.28"),
        "total_sales_revenue": Decimal("337.28"),
        "recognized_revenue_rate": 0.7096,
        "average_order_value": Decimal("67.46"),
        "unique_customers": 5,
        "highest_revenue_customer": "bob",
        "order_status_distribution": {
            "completed": 3,
            "shipped": 2,
            "cancelled": 1,
            "pending": 1,
        },
    }
    assert {name: result.report[name] for name in expected} == expected
    assert collect_sorted(result.published.read("monthly_summary")) == [
        ("2026-01", 3, 4, Decimal("171.48"), Decimal("129.48")),
        ("2026-02", 1, 3, Decimal("36.75"), Decimal("36.75")),
        ("2026-03", 3, 9, Decimal("267.05"), Decimal("171.05")),
    ]


def test_date_format_is_detected_per_file_from_first_parseable_date(spark, tmp_path):
    (tmp_path / "in").mkdir()
    dates_by_file = {
        "a": ["31.02.2025", "01/05/2025", "2025-01-06"],
        "b": ["01.05.2025"],
        "c": ["soon"],
    }
    for name, raw_dates in dates_by_file.items():
        records = (
            csv_record(order_id=name + raw_date, order_date=raw_date)
            for raw_date in raw_dates
        )
        (tmp_path / "in" / f"{name}.csv").write_bytes(csv_bytes(HEADER, *records))
    assert (
        main([f"{tmp_path}/in", "--output-dir", f"{tmp_path}/out", "--detect-dates"])
        == 0
    )
    published = current_set(spark, tmp_path / "out")
    columns = ("row_pos", "date_format", "order_date")
    assert collect_sorted(published.read("cleaned_orders"), *columns) == [
        (2, "slashed", date(2025, 1, 5)),
        (4, "dotted", date(2025, 5, 1)),
    ]
    rejected = collect_sorted(published.read("rejected_orders"), *columns)
    assert rejected == [(1, "slashed", None), (3, "slashed", None), (5, None, None)]


@pytest.mark.parametrize(("detect", "accepted"), [(False, [(2,)]), (True, [(1,)])])
def test_table_without_export_keys_is_treated_as_single_export(spark, detect, accepted):
    raw = raw_orders(spark, {"order_date": "14.03.2025"}, {})
    assert (
        collect_sorted(accept_orders(raw, RunSettings(detect_dates=detect)), "row_pos")
        == accepted
    )


def test_extra_upload_columns_pass_through_unchanged(spark, tmp_path):
    files = [
        csv_bytes(
            f",Status,{HEADER},a.b,Note,note", f'x, y ,{csv_record()},"1\r\n""2\\",NA,n'
        ),
        csv_bytes(
            f"{HEADER},fault_mask,record_no",
            f"{csv_record()},7,8",
            csv_record(order_id="B"),
        ),
        csv_bytes("order_id,of_a_refused_file", "C,1"),
    ]
    uploads = table(spark, "file_id long, file_bytes binary", enumerate(files, -1))
    uploads.write.parquet(str(tmp_path / "order_files.parquet"))
    assert collect_sorted(runs.extra_columns_run(spark, str(tmp_path))) == [
        (-1, 1, "", "x", "A", ""),
        (-1, 1, "Status", " y ", "A", ""),
        (-1, 1, "a.b", '1\r\n"2\\', "A", ""),
        (-1, 1, "note", "n", "A", ""),
        (0, 1, "fault_mask", "7", "A", "duplicate_order_id"),
        (0, 1, "record_no", "8", "A", "duplicate_order_id"),
    ]


@pytest.mark.parametrize(
    "names", [[], ["*", "a`b", "x\ny", " ", "_metadata", "total_orders"]]
)
def test_extra_upload_columns_are_optional_and_allow_special_names(
    spark, tmp_path, names
):
    header = HEADER + "".join(f',"{name}"' for name in names)
    content = csv_bytes(header, csv_record() + ",v" * len(names))
    uploads = table(spark, "file_id long, file_bytes binary", [(1, content)])
    uploads.write.parquet(str(tmp_path / "order_files.parquet"))
    actual = collect_sorted(
        runs.extra_columns_run(spark, str(tmp_path)), "column_name", "extra_value"
    )
    assert actual == [(name, "v") for name in sorted(names)]


def test_extra_columns_are_prefixed_on_collision_with_derived_columns(spark):
    raw = raw_orders(
        spark, {"row_digest": "a", "Fault_Mask": "b", "input_row_digest": "c"}
    )
    extra_columns = ("input_input_row_digest", "input_Fault_Mask", "input_row_digest")
    for accepted in (accepted_rows(validate_orders(raw)), accept_orders(raw)):
        assert collect_sorted(accepted, *extra_columns) == [("a", "b", "c")]


def test_tiny_negative_double_price_is_rejected(spark):
    raw = raw_orders(
        spark, {"unit_price": -1e-19}, {"unit_price": -0.0}, unit_price="double"
    )
    assert collect_by_position(validate_orders(raw), "rejection_reasons") == [
        "negative_unit_price",
        "",
    ]


def test_reconciliation_query_fails_on_corrupted_summary(spark, tmp_path, monkeypatch):
    def build_corrupted_summaries(orders):
        summary_dfs = build_summaries(orders)
        return (
            summary_dfs | {"month": summary_dfs["month"].limit(0)}
            if orders.sparkSession is spark
            else summary_dfs
        )

    raw_orders(spark, {}).write.parquet(str(tmp_path / "order_feed.parquet"))
    monkeypatch.setattr(summaries, "build_summaries", build_corrupted_summaries)
    with pytest.raises(
        ReconciliationError, match="month.order_count: expected 1, got 0"
    ):
        summaries.reconcile_summaries(spark, str(tmp_path))


def test_large_mismatch_set_is_fully_written_to_parquet(spark):
    expected = spark.range(100).withColumns(
        dict.fromkeys(MEASURES, lit(1).cast("long"))
    )
    with pytest.raises(ReconciliationError, match="400 mismatches in all") as exc_info:
        require_reconciled(expected, {"month": expected.limit(0)}, ["id"])
    assert exc_info.value.table in str(exc_info.value)
    assert (
        spark.read.parquet(exc_info.value.table)
        .select("id", "metric")
        .distinct()
        .count()
        == 400
    )


def test_expire_removes_only_own_superseded_and_failed_report_sets(spark, tmp_path):
    folder = ReportFolder(spark, tmp_path)
    df = spark.range(3)
    publish(spark, tmp_path, "foreign", {"rows": df})
    for run_id in ("old", "current"):
        publish(spark, folder, run_id, {"rows": df})
    with pytest.raises(ExportError):
        publish(
            spark, folder, "failed", {"rows": df, "unwritable": df.select(array("id"))}
        )
    assert len(list(Path(tmp_path, "sets").iterdir())) == 4
    folder.expire()
    remaining_run_ids = sorted(
        path.name.split("-")[1] for path in Path(tmp_path, "sets").iterdir()
    )
    assert remaining_run_ids == ["current", "foreign"]
    assert current_set(spark, tmp_path).read("rows").count() == 3
