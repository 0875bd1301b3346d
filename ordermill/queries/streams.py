"""Queries that backfill the streaming jobs from the warehouse and return their output tables.

Each input table is replayed in several batches, and the job is restarted between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, lit, nvl, regexp_extract

from ordermill.functions.dates import format_day
from ordermill.operators.pricing import price_orders
from ordermill.operators.summaries import with_amounts
from ordermill.plans.ledger import Ledger
from ordermill.queries.loads import new_store
from ordermill.queries.validation import REJECTION_LIMIT
from ordermill.sinks.raw_files import write_files
from ordermill.sources.warehouse import EXTRA_FIELDS, FEED_LAYOUT, Warehouse
from ordermill.storage.scratch import scratch_folder, scratch_scope
from ordermill.streaming.corrections import correction_match_writer, latest_order_writer
from ordermill.streaming.loading import replay, split_into_ranges
from ordermill.streaming.monitoring import quality_window_writer
from ordermill.streaming.orders import (
    summary_writer,
    upload_writer,
    validation_writer,
    watch_folder,
)

NUM_BATCHES = 3


def stream_order_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed as a stream and return all accepted and quarantined rows."""
    ledger = Ledger(new_store(spark), layout=FEED_LAYOUT, summaries=())
    replay(
        lambda feed: validation_writer(feed, ledger),
        _feed_batches(spark, data_dir),
        dense=True,
    )
    accepted_df = ledger.store.read("orders").select(
        "row_pos",
        "order_id",
        lit("").alias("rejection_reasons"),
        lit(True).alias("accepted"),
        "gross_revenue",
        "sales_revenue",
    )
    rejected_df = ledger.store.read("quarantine").select(
        "row_pos", "order_id", "rejection_reasons", lit(False).alias("accepted")
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the feed's orders, units and revenue by month and category."""
    store = new_store(spark)
    group_keys = ["order_month", "category"]
    replay(
        lambda feed: summary_writer(feed, store, group_keys),
        _feed_batches(spark, data_dir),
    )
    return with_amounts(store.read("summary"))


def stream_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream uploads from a landing directory and aggregate files, records and revenue by day.

    The date of receipt is encoded in the file name. Uploads with null content land as empty files.
    """
    store = new_store(spark)
    uploads_df = Warehouse(spark, data_dir).table("order_files")
    name = format_string("%s_%d.csv", format_day("received_at"), "file_id")
    files_df = uploads_df.withColumns(
        {"file_name": name, "file_bytes": nvl("file_bytes", lit(b""))}
    )
    received_date = regexp_extract("file_id", "([^/_]+)_[^/]+$", 1).cast("date")
    with scratch_scope(spark):
        landing_dir = str(scratch_folder(spark, "landing"))
        for batch_df in split_into_ranges(files_df, "file_id", NUM_BATCHES):
            write_files(batch_df, landing_dir)
            stream_df = watch_folder(spark, landing_dir).withColumn(
                "received_at", received_date
            )
            writer = upload_writer(stream_df, store, extra_fields=EXTRA_FIELDS)
            writer.trigger(availableNow=True).start().awaitTermination()
    return store.read("daily_intake").drop("revenue_cents")


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each sender's invalid-row rate against the limit in 1-day windows (6-hour slide)."""
    store = new_store(spark)
    deliveries_df = Warehouse(spark, data_dir).table("deliveries")
    replay(
        lambda feed: quality_window_writer(feed, deliveries_df, store, REJECTION_LIMIT),
        _feed_batches(spark, data_dir),
    )
    return store.read("quality_windows")


def stream_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the corrections and return the latest version of each corrected order."""
    store = new_store(spark)
    replay(
        lambda stream: latest_order_writer(stream, store),
        _correction_batches(spark, data_dir),
    )
    return price_orders(store.read("current_orders")).select(
        "order_id",
        "change_id",
        "sent_at",
        "customer_id",
        "status",
        "gross_revenue",
        "sales_revenue",
        "versions",
    )


def stream_correction_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each invalid feed row to its first correction within a week, streaming both inputs."""
    store = new_store(spark)
    replay(
        lambda feed, corrections: correction_match_writer(feed, corrections, store),
        _feed_batches(spark, data_dir),
        _correction_batches(spark, data_dir),
    )
    return store.read("matches").drop("sent_at")


def _feed_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_into_ranges(Warehouse(spark, data_dir).feed(), "row_pos", NUM_BATCHES)


def _correction_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_into_ranges(
        Warehouse(spark, data_dir).corrections(), "change_id", NUM_BATCHES
    )
