"""Data quality queries for the feed: rule violations, their sources and their revenue impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.analytics import deliveries, faults, repeats
from ordermill.operators.rules import FAULT_MASK
from ordermill.operators.validate import check_fields
from ordermill.sources.warehouse import FEED_FIELDS, FEED_LAYOUT, Warehouse


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: nulls, null tokens, blanks, padding, distinct values and length."""
    return faults.profile_columns(
        Warehouse(spark, data_dir).table("order_feed"), FEED_FIELDS
    )


def top_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent invalid raw values per rule, for senders to fix."""
    return faults.get_top_invalid_values(
        Warehouse(spark, data_dir).judged_feed_with_raw_values(), top=10
    )


def rule_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules that fail together, which suggests a common upstream cause."""
    return faults.compute_rule_cooccurrence(Warehouse(spark, data_dir).judged_feed())


def quarantined_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quarantined order value by month and rejection reason, to prioritise fixes."""
    return faults.compute_quarantined_revenue(Warehouse(spark, data_dir).judged_feed())


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 25 rejected rows per rule, with their raw order ids."""
    validated_df = Warehouse(spark, data_dir).judged_feed_with_raw_values()
    review_df = validated_df.select(
        "row_pos", col("raw_order_id").alias("order_id"), FAULT_MASK
    )
    return faults.sample_per_rule(review_df, size=25)


def sender_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection rate and most common violation per sender and month."""
    warehouse = Warehouse(spark, data_dir)
    return deliveries.compute_sender_quality_trend(
        warehouse.judged_feed(), warehouse.table("deliveries")
    )


def quality_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery's error rate with its sender's previous ten, and flag spikes."""
    warehouse = Warehouse(spark, data_dir)
    return deliveries.detect_quality_drift(
        check_fields(warehouse.feed()), warehouse.table("deliveries")
    )


def duplicate_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate of an order id and the fields that differ from its first occurrence."""
    return repeats.trace_duplicate_lineage(Warehouse(spark, data_dir).feed())


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate deliveries, such as an export that was sent twice."""
    return repeats.find_resent_deliveries(
        Warehouse(spark, data_dir).feed(), FEED_LAYOUT
    )
