"""Streaming ingestion of raw order rows and uploaded files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from ordermill.functions.money import to_amount
from ordermill.functions.numbers import total
from ordermill.model import DEFAULT_LAYOUT, DEFAULT_SETTINGS, RowLayout, RunSettings
from ordermill.operators.joins import anti_join
from ordermill.operators.pricing import price_orders
from ordermill.operators.report import revenue_sums, row_counts
from ordermill.operators.rules import FAULT_MASK
from ordermill.operators.summaries import refresh_summary
from ordermill.operators.validate import accepted_rows, deduplicate_by_order_id
from ordermill.plans.batch_runs import FILE_LAYOUT
from ordermill.plans.judging import validate_and_price, mark_overflowing_runs
from ordermill.plans.ledger import Ledger
from ordermill.sources.folders import list_files, with_file_bytes
from ordermill.sources.uploads import inspect_uploads, refusal_cause, upload_records
from ordermill.storage.scratch import materialize
from ordermill.storage.tables import Append, Change, Replace, Snapshot, TableStore
from ordermill.streaming.loading import STREAM_LOAD_ID, batch_writer, store_writer

_LANDING_FOLDER = "landing_folder"
_PRICED_FIELDS = ("order_id", "order_date", "quantity", "unit_price", "status")
_INGESTION_METRICS = (
    "file_count",
    "refused_files",
    "total_orders",
    "rejected_records",
    "revenue_cents",
)


def validation_writer(raw_df: DataFrame, ledger: Ledger) -> DataStreamWriter:
    """Route each incoming row to the ledger's ``orders`` or ``quarantine`` table.

    Rows are ordered by micro-batch, then by position within the micro-batch.
    """
    return batch_writer(
        raw_df,
        ledger.store,
        lambda batch_df, batch_id: ledger.load(STREAM_LOAD_ID, batch_df, batch_id),
    )


def summary_writer(
    raw_df: DataFrame,
    store: TableStore,
    group_keys: Sequence[str],
    settings: RunSettings = DEFAULT_SETTINGS,
    layout: RowLayout = DEFAULT_LAYOUT,
) -> DataStreamWriter:
    """Maintain ``summary``: metrics for accepted orders, aggregated by ``group_keys``.

    Rejection reasons are not reported, so the only other state is the ``order_ids`` table of seen ids.
    """

    def plan_changes(snapshot: Snapshot, batch_df: DataFrame) -> dict[str, Change]:
        required_columns = {*group_keys, *_PRICED_FIELDS, FAULT_MASK}
        deduped_df = deduplicate_by_order_id(batch_df, settings, layout)
        deduped_df = materialize(
            deduped_df.drop(
                *(name for name in deduped_df.columns if name not in required_columns)
            )
        )
        if (seen_ids_df := snapshot.get("order_ids")) is not None:
            deduped_df = materialize(anti_join(deduped_df, seen_ids_df, ["order_id"]))
        orders_df = price_orders(accepted_rows(deduped_df), settings.revenue_statuses)
        return {
            "order_ids": Append(deduped_df.select("order_id")),
            "summary": Replace(
                refresh_summary(snapshot.get("summary"), group_keys, orders_df)
            ),
        }

    return store_writer(raw_df, store, plan_changes)


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream for ``upload_writer`` that lists a landing folder in every micro-batch.

    Files are listed regardless of size, age or name, except that a leading dot marks a file as in
    progress. Move or rename each file once it is complete. Its path is its ``file_id``. Set a
    trigger on the writer, or it will poll continuously.
    """
    rate_reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1)
    listings_df = list_files(rate_reader.option("numPartitions", 1).load(), folder)
    return listings_df.withColumn(_LANDING_FOLDER, lit(str(folder)))


def upload_writer(
    uploads_df: DataFrame,
    store: TableStore,
    settings: RunSettings = DEFAULT_SETTINGS,
    extra_fields: Sequence[str] = (),
) -> DataStreamWriter:
    """Validate and price each incoming file as an independent run.

    Records are routed to ``orders`` or ``quarantine``. ``files`` records each file's outcome and
    any rejection reason, and ``daily_intake`` holds the totals per received date.

    Args:
        uploads_df: A stream of ``file_id``, ``received_at`` and ``file_bytes``, or the result of
            ``watch_folder``. Files whose id was seen in an earlier micro-batch are skipped.
    """

    def plan_changes(snapshot: Snapshot, batch_df: DataFrame) -> dict[str, Change]:
        if (new_files_df := _read_new_files(snapshot, batch_df)) is None:
            return {}
        inspected_df = materialize(inspect_uploads(new_files_df))
        records_df = materialize(upload_records(inspected_df, "file_id", extra_fields))
        validation = validate_and_price(records_df, settings, FILE_LAYOUT)
        outcome_columns = [
            "file_id",
            "received_at",
            "outcome",
            refusal_cause().alias("cause"),
        ]
        files_df = mark_overflowing_runs(
            inspected_df.select(*outcome_columns), validation.overflowing
        )
        daily_metrics_df = _aggregate_daily_ingestion(
            snapshot.get("daily_intake"), files_df, validation.rows
        )
        return {
            "files": Append(files_df),
            "orders": Append(validation.orders),
            "quarantine": Append(validation.quarantine),
            "daily_intake": Replace(daily_metrics_df),
        }

    return store_writer(uploads_df, store, plan_changes)


def _read_new_files(snapshot: Snapshot, batch_df: DataFrame) -> DataFrame | None:
    """Return unprocessed files with their bytes, or None. Listed files are not read until now."""
    new_files_df = materialize(batch_df)
    if (processed_df := snapshot.get("files")) is not None:
        new_files_df = materialize(anti_join(new_files_df, processed_df, ["file_id"]))
    if (first_row := new_files_df.drop("file_bytes").first()) is None:
        return None
    return (
        with_file_bytes(new_files_df.drop(_LANDING_FOLDER), first_row[_LANDING_FOLDER])
        if _LANDING_FOLDER in first_row
        else new_files_df
    )


def _aggregate_daily_ingestion(
    existing_df: DataFrame | None, files_df: DataFrame, validated_df: DataFrame
) -> DataFrame:
    file_metrics_df = validated_df.groupBy("file_id").agg(
        *row_counts(), *revenue_sums()
    )
    partial_metrics_df = (
        files_df.join(file_metrics_df, "file_id", "left")
        .withColumn("file_count", lit(1))
        .withColumn("refused_files", (col("outcome") != "ok").cast("int"))
        .withColumn("revenue_cents", col("revenue_cents").cast("decimal(38,0)"))
        .select(to_date("received_at").alias("received_date"), *_INGESTION_METRICS)
    )
    if existing_df is not None:
        partial_metrics_df = partial_metrics_df.unionByName(
            existing_df.select(*partial_metrics_df.columns)
        )
    return (
        partial_metrics_df.groupBy("received_date")
        .agg(*(total(name).alias(name) for name in _INGESTION_METRICS))
        .withColumn("total_sales_revenue", to_amount("revenue_cents"))
    )
