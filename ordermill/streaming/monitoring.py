"""Streaming data quality monitoring per sender."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, window
from pyspark.sql.streaming import DataStreamWriter

from ordermill.model import DEFAULT_SETTINGS, RunSettings
from ordermill.operators.rules import is_accepted
from ordermill.operators.validate import check_fields
from ordermill.storage.tables import Change, Replace, Snapshot, TableStore
from ordermill.streaming.loading import store_writer

_COUNT_COLUMNS = ("total_rows", "faulty_rows")


def quality_window_writer(
    raw_df: DataFrame,
    deliveries_df: DataFrame,
    store: TableStore,
    max_error_rate: Decimal,
    slide_hours: int = 6,
    slides_per_window: int = 4,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataStreamWriter:
    """Maintain ``quality_windows``: invalid row counts per sender and sliding event-time window.

    A row updates its windows however late it arrives. The table grows with the number of windows
    and senders, not with the number of rows.

    Args:
        raw_df: A stream of order rows with ``delivery_id`` and ``sent_at``. Rows with a null
            timestamp are excluded from all windows.
        deliveries_df: The ``sender`` of each ``delivery_id``. Unknown senders are grouped as null.
    """
    slide_duration = f"{slide_hours} hours"
    window_duration = f"{slide_hours * slides_per_window} hours"

    def plan_changes(snapshot: Snapshot, batch_df: DataFrame) -> dict[str, Change]:
        # Pre-aggregate by delivery and slide so the join and window expansion process fewer rows.
        slide_counts_df = (
            check_fields(batch_df, settings)
            .groupBy("delivery_id", window("sent_at", slide_duration).alias("slide"))
            .agg(
                count("*").alias("total_rows"),
                count_if(~is_accepted()).alias("faulty_rows"),
            )
            .select(
                "delivery_id", col("slide.start").alias("slide_start"), *_COUNT_COLUMNS
            )
        )
        partial_counts_df = (
            slide_counts_df.join(
                deliveries_df.select("delivery_id", "sender"), "delivery_id", "left"
            )
            .withColumn(
                "window", window("slide_start", window_duration, slide_duration)
            )
            .select(
                col("window.start").alias("window_start"), "sender", *_COUNT_COLUMNS
            )
        )
        if (existing_df := snapshot.get("quality_windows")) is not None:
            partial_counts_df = partial_counts_df.unionByName(
                existing_df.drop("over_limit")
            )
        windows_df = partial_counts_df.groupBy("window_start", "sender").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        over_limit = col("faulty_rows") > col("total_rows") * lit(max_error_rate)
        return {
            "quality_windows": Replace(windows_df.withColumn("over_limit", over_limit))
        }

    return store_writer(raw_df, store, plan_changes)
