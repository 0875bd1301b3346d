"""Row-level queries: normalized values, rule violations, and accepted and rejected row exports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics.repeats import flag_rescued_rows
from ordermill.operators import normalize, report
from ordermill.operators.date_detection import with_detected_dates
from ordermill.operators.gates import evaluate_rejection_rate
from ordermill.operators.rules import is_accepted
from ordermill.operators.validate import rejected_rows
from ordermill.queries.exporting import through_csv
from ordermill.sources.warehouse import FEED_FIELDS, FEED_LAYOUT, Warehouse
from ordermill.storage.scratch import materialize

# Data quality threshold for the fraction of rejected or invalid rows in a feed.
REJECTION_LIMIT = Decimal("0.2")


def normalize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all feed rows: trim text, lowercase the status, and parse dates and numbers."""
    feed_df = Warehouse(spark, data_dir).feed()
    return normalize.normalize_orders(feed_df).select("row_pos", *FEED_FIELDS)


def order_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's rule violations and whether it is accepted."""
    validated_df = Warehouse(spark, data_dir).judged_feed()
    return validated_df.select(
        "row_pos", "rejection_reasons", is_accepted().alias("accepted")
    )


def first_valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed, accepting the first valid row per order ID.

    Rows that an earlier invalid row would otherwise make duplicates are flagged as ``rescued``.
    """
    return flag_rescued_rows(Warehouse(spark, data_dir).feed(), FEED_LAYOUT).select(
        "row_pos",
        "order_id",
        "rejection_reasons",
        is_accepted().alias("accepted"),
        "rescued",
    )


def cleaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the accepted feed rows with their revenue to CSV and read them back."""
    orders_df = Warehouse(spark, data_dir).feed_orders()
    columns = ("row_pos", *FEED_FIELDS, "gross_revenue", "sales_revenue", "order_month")
    return through_csv(materialize(orders_df.select(*columns)).orderBy("row_pos"))


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the quarantined feed rows with their rejection reasons to CSV and read them back."""
    rejected_df = rejected_rows(Warehouse(spark, data_dir).judged_feed())
    quarantine_df = materialize(
        rejected_df.select("row_pos", *FEED_FIELDS, "rejection_reasons")
    )
    return through_csv(quarantine_df.orderBy("row_pos"))


def issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows that violate each rule."""
    return report.issue_counts(Warehouse(spark, data_dir).judged_feed())


def rejection_rate_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the feed, validated as a single run, is within the rejection limit."""
    counts_df = Warehouse(spark, data_dir).judged_feed().agg(*report.row_counts())
    return evaluate_rejection_rate(counts_df, REJECTION_LIMIT)


def delivery_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed row's date using the format of the first parseable date in its delivery."""
    parsed_df = with_detected_dates(Warehouse(spark, data_dir).feed(), FEED_LAYOUT)
    return parsed_df.select("row_pos", "delivery_id", "date_format", "order_date")
