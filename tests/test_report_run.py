"""End-to-end tests for the report job, report publishing and the CLI."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from ordermill import (
    ExportError,
    QualityGateError,
    ReconciliationError,
    RunSettings,
    current_set,
    run_folder_report,
    run_report,
    run_table_report,
)
from ordermill.__main__ import main
from ordermill.plans.report_run import RunMetadata, prepare_run
from ordermill.sinks.report_set import publish
from tests.building import (
    HEADER,
    csv_bytes,
    raw_orders,
    csv_record,
    collect_sorted,
    table,
)


def read_artifact_lines(published, artifact):
    """Return the lines of an artifact's part files, keeping only the first file's header."""
    part_files = sorted(Path(published.artifacts()[artifact]).glob("part-*"))
    first, *rest = (path.read_text().splitlines() for path in part_files)
    return first + [line for lines in rest for line in lines[1:]]


def test_run_report_publishes_expected_artifacts_from_csv(spark, tmp_path, caplog):
    source = tmp_path / "orders.csv"
    source.write_bytes(
        csv_bytes(
            f"{HEADER},note",
            '01,2025-01-05,ann,p1, Kettle ,Kitchen,3,1.005,NL,Shipped,"fragile, very"',
            "02,2025-02-07 08:00:00,bob,p2,Rake,Garden,5,20,SE,cancelled,",
            "03,2025-01-09,bob,p1,Kettle,Kitchen,1,4.50,NL,SHIPPED,",
            "03,2025-01-09,bob,p1,Kettle,Kitchen,1,4.50,NL,SHIPPED,",
            "04,soon,cy,p1,Kettle,Kitchen,1.50,4.50,NA,completed,",
        )
    )
    with caplog.at_level("INFO", logger="ordermill"):
        result = run_report(spark, source, tmp_path / "out", run_id="nightly")

    published = current_set(spark, tmp_path / "out")
    measures = "order_count,units_ordered,gross_revenue,revenue"
    artifact_lines = {
        name: read_artifact_lines(published, name) for name in published.artifacts()
    }
    (report,) = map(json.loads, artifact_lines.pop("run_summary"))
    assert artifact_lines == {
        "cleaned_orders": [
            f"row_pos,{HEADER},note,gross_revenue,sales_revenue,order_month",
            "1,01,2025-01-05,ann,p1,Kettle,Kitchen,3,1.01,NL,shipped,"
            '"fragile, very",3.03,3.03,2025-01',
            "2,02,2025-02-07,bob,p2,Rake,Garden,5,20.00,SE,cancelled,,100.00,0.00,2025-02",
            "3,03,2025-01-09,bob,p1,Kettle,Kitchen,1,4.50,NL,shipped,,4.50,4.50,2025-01",
        ],
        "rejected_orders": [
            f"row_pos,{HEADER},note,rejection_reasons",
            "4,03,2025-01-09,bob,p1,Kettle,Kitchen,1,4.5,NL,shipped,,"
            "duplicate_row;duplicate_order_id",
            "5,04,,cy,p1,Kettle,Kitchen,1.5,4.5,,completed,,"
            "invalid_order_date;missing_country;invalid_quantity_type",
        ],
        "customer_summary": [
            f"customer_id,{measures}",
            "bob,2,6,104.50,4.50",
            "ann,1,3,3.03,3.03",
        ],
        "product_summary": [
            f"product_id,product_name,category,{measures}",
            "p1,Kettle,Kitchen,2,4,7.53,7.53",
            "p2,Rake,Garden,1,5,100.00,0.00",
        ],
        "category_summary": [
            f"category,{measures}",
            "Kitchen,2,4,7.53,7.53",
            "Garden,1,5,100.00,0.00",
        ],
        "monthly_summary": [
            f"order_month,{measures}",
            "2025-01,2,4,7.53,7.53",
            "2025-02,1,5,100.00,0.00",
        ],
    }
    assert list(report) == list(result.report)
    assert report.pop("started_at") < report.pop("completed_at")
    assert report.pop("duration_seconds") > 0
    assert report == {
        "run_id": "nightly",
        "source": str(source),
        "total_orders": 5,
        "valid_orders": 3,
        "rejected_records": 2,
        "acceptance_rate": 0.6,
        "rejection_rate": 0.4,
        "gross_revenue": 107.53,
        "total_sales_revenue": 7.53,
        "recognized_revenue_rate": 0.07,
        "average_order_value": 3.76,
        "unique_customers": 2,
        "best_selling_product": "Rake",
        "highest_revenue_product": "Kettle",
        "highest_revenue_customer": "bob",
        "monthly_revenue": {"2025-01": 7.53, "2025-02": 0},
        "order_status_distribution": {"shipped": 2, "cancelled": 1},
        "issue_counts": {
            "duplicate_row": 1,
            "duplicate_order_id": 1,
            "invalid_order_date": 1,
            "missing_country": 1,
            "invalid_quantity_type": 1,
        },
    }
    assert "run nightly: rejected 2 of 5 rows" in caplog.text


def test_run_without_accepted_rows_publishes_before_failing_quality_gate(
    spark, tmp_path
):
    raw = raw_orders(spark, {"quantity": "1e18", "unit_price": "1e9", "status": "lost"})
    with pytest.raises(QualityGateError, match="rejected 1 of 1 rows"):
        run_table_report(raw, tmp_path, settings=RunSettings(max_rejection_rate=0.5))
    published = current_set(spark, tmp_path)
    assert len(published.artifacts()) == 7
    for empty_artifact in ("cleaned_orders", "monthly_summary"):
        assert len(read_artifact_lines(published, empty_artifact)) == 1
    report = published.read("run_summary").first()
    assert (
        report.gross_revenue,
        report.average_order_value,
        report.unique_customers,
    ) == (0, 0, 0)
    assert (report.best_selling_product, report.monthly_revenue) == (None, {})
    assert (
        '"best_selling_product":null'
        in read_artifact_lines(published, "run_summary")[0]
    )


def test_nothing_is_written_when_reconciliation_fails(spark, tmp_path):
    run = prepare_run(raw_orders(spark, {}))
    corrupted_run = replace(
        run, summaries=run.summaries | {"month": run.summaries["month"].limit(0)}
    )
    with pytest.raises(ReconciliationError, match="month.order_count"):
        corrupted_run.publish(tmp_path / "out", RunMetadata.start("test"))
    assert not (tmp_path / "out").exists()


def test_publish_is_atomic_across_failure_and_retry(spark, tmp_path):
    df = spark.range(3)
    assert current_set(spark, tmp_path) is None
    publish(spark, tmp_path, "one", {"kept": df, "stale": df})

    failing_df = df.select(raise_error("disk full").cast("long").alias("id"))
    with pytest.raises(ExportError, match="disk full"):
        publish(spark, tmp_path, "../two", {"kept": spark.range(9), "new": failing_df})
    assert collect_sorted(current_set(spark, tmp_path).row_counts()) == [
        ("kept", 3),
        ("stale", 3),
    ]

    publish(spark, tmp_path, "../two", {"kept": spark.range(9), "new": df})
    assert list(current_set(spark, tmp_path).artifacts()) == ["kept", "new"]
    assert collect_sorted(current_set(spark, tmp_path).row_counts()) == [
        ("kept", 9),
        ("new", 3),
    ]


def test_folder_report_combines_inputs_and_lists_rejected_files(spark, tmp_path):
    contents = {
        "1.csv": csv_bytes(f"{HEADER},gift", f"{csv_record()},"),
        "2.csv": csv_bytes(
            f"note,{HEADER}", f",{csv_record()}", f"again,{csv_record()}"
        ),
        "3.csv": b"",
        "4.csv": csv_bytes(HEADER.replace("status", "state"), csv_record()),
        "_5.csv": csv_bytes(HEADER, csv_record(order_id="")),
    }
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / name).write_bytes(content)
    published = run_folder_report(spark, tmp_path / "in", tmp_path / "out").published
    rejected = published.read("rejected_orders")
    assert collect_sorted(rejected, "file_name", "record_no", "rejection_reasons") == [
        ("2.csv", 1, "duplicate_row;duplicate_order_id"),
        ("2.csv", 2, "duplicate_order_id"),
        ("_5.csv", 1, "missing_order_id"),
    ]
    assert collect_sorted(published.read("refused_files")) == [
        ("3.csv", "empty"),
        ("4.csv", "missing_columns: status"),
    ]


@pytest.mark.parametrize(
    ("arguments", "exit_code"),
    [
        ("orders.csv --supported-statuses lost --strict", 0),
        ("orders.csv --strict", 1),
        ("absent.csv", 2),
        ("short.csv", 2),
        ("orders.csv --output-dir {folder}/short.csv", 3),
    ],
)
def test_cli_returns_expected_exit_code(spark, tmp_path, arguments, exit_code):
    (tmp_path / "orders.csv").write_bytes(csv_bytes(HEADER, csv_record(status="lost")))
    (tmp_path / "short.csv").write_bytes(csv_bytes("order_id", "A"))
    command_line = "--output-dir {folder}/out {folder}/" + arguments
    assert (
        main([arg.format(folder=tmp_path) for arg in command_line.split()]) == exit_code
    )
    assert (current_set(spark, tmp_path / "out") is not None) == (exit_code < 2)


def test_invalid_arguments_exit_with_input_error_code():
    with pytest.raises(SystemExit) as exc_info:
        main(["orders.csv", "--max-rejection-rate", "20"])
    assert exc_info.value.code == 2
