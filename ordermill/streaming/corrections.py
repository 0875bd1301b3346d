"""Streaming jobs for corrections, which may arrive out of order or more than once."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    sequence,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from ordermill.functions.dates import format_day, format_month
from ordermill.model import DEFAULT_SETTINGS, ORDER_FIELDS, RunSettings
from ordermill.operators.corrections import match_corrections, version
from ordermill.operators.joins import lookup, semi_join
from ordermill.operators.rules import is_accepted
from ordermill.operators.validate import check_fields
from ordermill.plans.correction_intake import receive_corrections
from ordermill.storage.scratch import materialize
from ordermill.storage.tables import Append, Change, Snapshot, TableStore, Upsert
from ordermill.streaming.loading import store_writer


def latest_order_writer(
    corrections_df: DataFrame,
    store: TableStore,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataStreamWriter:
    """Upsert each order's latest valid version and version count into ``current_orders``."""

    def plan_changes(snapshot: Snapshot, batch_df: DataFrame) -> dict[str, Change]:
        valid_df, changes = receive_corrections(snapshot, batch_df, settings)
        payload = struct(*(name for name in valid_df.columns if name != "order_id"))
        candidates_df = valid_df.withColumn("versions", lit(1))
        if (current_df := snapshot.get("current_orders")) is not None:
            candidates_df = candidates_df.unionByName(
                semi_join(current_df, valid_df, ["order_id"])
            )
        latest_df = (
            candidates_df.groupBy("order_id")
            .agg(
                max_by(payload, version()).alias("latest"),
                F.sum("versions").alias("versions"),
            )
            .select("order_id", "latest.*", "versions")
        )
        return changes | {
            "current_orders": Upsert(latest_df, format_month("sent_at"), ["order_id"])
        }

    return store_writer(corrections_df, store, plan_changes)


def correction_match_writer(
    raw_df: DataFrame,
    corrections_df: DataFrame,
    store: TableStore,
    match_window: timedelta = timedelta(days=7),
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataStreamWriter:
    """Maintain ``matches``: each invalid order row and its first correction within ``match_window``.

    Either side may arrive first, so both are stored in the ``events`` table, and rows that a
    micro-batch can affect are rematched. Both tables are partitioned by day, and a micro-batch
    reads only the partitions within its match window.

    Args:
        raw_df: A stream of order rows with a unique ``row_pos`` and ``sent_at``. Rows with a null
            timestamp or order id cannot be matched and are dropped.
    """
    combined_df = raw_df.select("row_pos", "sent_at", *ORDER_FIELDS).unionByName(
        corrections_df.select("change_id", "sent_at", *ORDER_FIELDS),
        allowMissingColumns=True,
    )

    def plan_changes(snapshot: Snapshot, batch_df: DataFrame) -> dict[str, Change]:
        is_correction = isnotnull("change_id")
        # Only invalid order rows and valid corrections take part in matching.
        events_df = new_events_df = materialize(
            check_fields(batch_df, settings)
            .filter(is_accepted() == is_correction)
            .select("order_id", "sent_at", "row_pos", "change_id")
            .dropna(subset=["order_id", "sent_at"])
        )
        order_days, correction_days = _get_match_window_days(
            new_events_df, match_window
        )
        if "events" in snapshot.schemas:
            order_events_df = snapshot.read("events", order_days).filter(~is_correction)
            history_df = order_events_df.union(
                snapshot.read("events", correction_days).filter(is_correction)
            )
            events_df = materialize(
                new_events_df.unionByName(
                    _filter_to_match_window(history_df, new_events_df, match_window)
                )
            )
        invalid_orders_df = events_df.filter(~is_correction)
        valid_corrections_df = events_df.filter(is_correction).distinct()
        matches_df = match_corrections(
            invalid_orders_df, valid_corrections_df, match_window
        )
        day = format_day("sent_at")
        return {
            "events": Append(new_events_df, day),
            "matches": Upsert(matches_df, day, ["row_pos"], found_in=order_days),
        }

    return store_writer(combined_df, store, plan_changes)


def _get_match_window_days(
    new_events_df: DataFrame, match_window: timedelta
) -> tuple[set[str], set[str]]:
    """Return the day partitions to read for potentially affected rows and for their corrections."""
    window_days = math.ceil(match_window / timedelta(days=1))
    offsets = explode(sequence(lit(-window_days), lit(window_days)))
    day_offsets_df = (
        new_events_df.select(to_date("sent_at").alias("day"))
        .distinct()
        .withColumn("shift", offsets)
    )
    min_offset_by_day = dict(
        day_offsets_df.groupBy(format_day(date_add("day", "shift")))
        .min("shift")
        .collect()
    )
    return {day for day, offset in min_offset_by_day.items() if offset <= 0}, set(
        min_offset_by_day
    )


def _filter_to_match_window(
    history_df: DataFrame, new_events_df: DataFrame, match_window: timedelta
) -> DataFrame:
    """Return stored rows the new events could correct, plus corrections for those and the new rows.

    Filtering by time as well as id avoids reprocessing a placeholder id's full history every batch.
    """
    bounds_df = new_events_df.groupBy("order_id").agg(
        (F.min("sent_at") - match_window).alias("since"),
        F.max("sent_at").alias("latest"),
    )
    latest = col("latest")
    upper_bound = when(isnull("change_id"), latest).otherwise(latest + match_window)
    joined_df = lookup(
        history_df,
        bounds_df,
        ["order_id"],
        spread_by=["row_pos", "change_id"],
        how="inner",
    )
    return joined_df.filter(col("sent_at").between(col("since"), upper_bound)).select(
        *history_df.columns
    )
