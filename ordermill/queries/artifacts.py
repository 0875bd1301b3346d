"""Queries that publish the report artifacts for the typed orders and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.report import BREAKDOWNS, HEADLINE_METRICS
from ordermill.plans.report_run import RunMetadata, prepare_run, run_table_report
from ordermill.queries.figures import as_json
from ordermill.queries.runs import new_output
from ordermill.sinks.report_set import RUN_SUMMARY, publish
from ordermill.sources.warehouse import Warehouse


def sink_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accepted, priced orders to CSV and read them back."""
    return _written(spark, data_dir, "cleaned_orders")


def sink_rejected_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected rows and their rejection reasons to CSV and read them back."""
    return _written(spark, data_dir, "rejected_orders")


def sink_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product summary to CSV and read it back."""
    return _written(spark, data_dir, "product_summary")


def sink_summary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the JSON report, dropping timing columns and serializing breakdowns to JSON."""
    report = _written(spark, data_dir, RUN_SUMMARY)
    return report.select(
        "run_id", "source", *HEADLINE_METRICS, *map(as_json, BREAKDOWNS)
    )


def publish_report_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full report set and return the row count of each artifact."""
    typed_df = Warehouse(spark, data_dir).table("typed_orders")
    return run_table_report(
        typed_df, new_output(spark), source="typed_orders"
    ).published.row_counts()


def _written(spark: SparkSession, data_dir: str, artifact: str) -> DataFrame:
    metadata = RunMetadata.start("typed_orders", run_id="typed")
    df = prepare_run(Warehouse(spark, data_dir).table(metadata.source)).artifacts(
        metadata
    )[artifact]
    return publish(spark, new_output(spark), metadata.run_id, {artifact: df}).read(
        artifact
    )
