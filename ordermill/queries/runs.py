"""Queries that run the report job end to end on each input type and return its published output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    lpad,
    struct,
    substring_index,
    when,
)

from ordermill.analytics.report_changes import compare_sets
from ordermill.errors import QualityGateError
from ordermill.functions.columns import column
from ordermill.functions.dates import format_month
from ordermill.functions.money import AMOUNT_TYPE
from ordermill.functions.numbers import total
from ordermill.model import DuplicatePolicy, RunSettings
from ordermill.operators.report import HEADLINE_METRICS
from ordermill.operators.sorting import sort_rows
from ordermill.plans.batch_runs import run_each_delivery, run_each_file
from ordermill.plans.report_run import run_folder_report, run_report, run_table_report
from ordermill.queries.exporting import export_csv
from ordermill.sinks.raw_files import write_files
from ordermill.sinks.report_set import RUN_SUMMARY, ReportFolder, ReportSet, current_set
from ordermill.sources.warehouse import EXTRA_FIELDS, FEED_FIELDS, Warehouse
from ordermill.storage.scratch import scratch_folder

_COMPRESSION = "gzip"
_MIN_ID = -(2**63)
_RUN_COLUMNS = (
    "outcome",
    "exit_code",
    "total_orders",
    "valid_orders",
    "rejected_records",
    "gross_revenue",
    "total_sales_revenue",
)


def order_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job on a CSV export of the feed and return the report's headline metrics."""
    result = run_report(spark, export_feed(spark, data_dir), new_output(spark))
    return result.published.read(RUN_SUMMARY).select(*HEADLINE_METRICS)


def strict_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job on the feed in strict mode and return artifact row counts and the gate result."""
    output, exit_code = new_output(spark), 0
    try:
        run_report(
            spark,
            export_feed(spark, data_dir),
            output,
            settings=RunSettings(strict=True),
        )
    except QualityGateError as error:
        exit_code = error.exit_code
    row_counts = current_set(spark, output).row_counts()
    return row_counts.withColumns(
        {"passed": lit(exit_code == 0), "exit_code": lit(exit_code)}
    )


def typed_orders_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job on the typed orders table and return each row's published outcome."""
    typed_df = Warehouse(spark, data_dir).table("typed_orders")
    published = run_table_report(
        typed_df, new_output(spark), source="typed_orders"
    ).published
    accepted_df = published.read("cleaned_orders").select(
        "row_pos",
        "order_id",
        lit("").alias("rejection_reasons"),
        "order_month",
        "unit_price",
        "gross_revenue",
        "sales_revenue",
    )
    rejected_df = published.read("rejected_orders").select(
        "row_pos", "order_id", "rejection_reasons"
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def folder_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job on a folder containing all uploads and return the monthly summary."""
    folder = _land_uploads(spark, data_dir)
    result = run_folder_report(
        spark, folder, new_output(spark), extra_fields=EXTRA_FIELDS
    )
    return result.published.read("monthly_summary")


def extra_columns_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job on all uploads, keeping every extra column, and unpivot their non-null values."""
    folder = _land_uploads(spark, data_dir)
    output = new_output(spark)
    published = run_folder_report(
        spark, folder, output, keep_extra_columns=True
    ).published
    extra_structs = (
        struct(
            lit(source_name or "").alias("column_name"),
            column(published_name).alias("extra_value"),
        )
        for source_name, published_name in published.read("extra_columns").collect()
    )
    unsigned_id = substring_index("file_name", ".", 1).cast("decimal(20,0)")
    unpivoted_df = _detail_rows(published).select(
        (unsigned_id + lit(_MIN_ID)).cast("long").alias("file_id"),
        "record_no",
        inline(
            array(*extra_structs).cast(
                "array<struct<column_name: string, extra_value: string>>"
            )
        ),
        "order_id",
        coalesce("rejection_reasons", lit("")).alias("rejection_reasons"),
    )
    return unpivoted_df.filter(isnotnull("extra_value"))


def detected_dates_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job with per-delivery date format detection and aggregate by format and month."""
    feed = Warehouse(spark, data_dir).feed()
    settings = RunSettings(detect_dates=True)
    result = run_table_report(
        feed.drop("sent_at"),
        new_output(spark),
        settings=settings,
        export_keys=["delivery_id"],
    )
    is_accepted = isnull("rejection_reasons")
    return (
        _detail_rows(result.published)
        .groupBy("date_format", format_month("order_date").alias("order_month"))
        .agg(
            count_if(is_accepted).alias("valid_orders"),
            count_if(~is_accepted).alias("rejected_records"),
            total(when(is_accepted, col("quantity").cast("long"))).alias(
                "units_ordered"
            ),
            total("gross_revenue").cast(AMOUNT_TYPE).alias("gross_revenue"),
            total("sales_revenue").cast(AMOUNT_TYPE).alias("revenue"),
        )
    )


def compare_report_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the report sets published under the default and ``FIRST_VALID`` duplicate policies."""
    export_path = export_feed(spark, data_dir)
    policy = DuplicatePolicy.FIRST_VALID
    before, after = (
        run_report(spark, export_path, new_output(spark), settings=settings).published
        for settings in (RunSettings(), RunSettings(duplicate_policy=policy))
    )
    return compare_sets(before, after)


def file_report_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job once per upload and return each run's outcome and headline metrics."""
    uploads = Warehouse(spark, data_dir).table("order_files")
    runs = run_each_file(uploads, new_output(spark), extra_fields=EXTRA_FIELDS)
    return runs.select(
        "file_id", *_RUN_COLUMNS, "average_order_value", "best_selling_product"
    )


def delivery_report_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job once per delivery using its profile and return each run's outcome and metrics."""
    warehouse = Warehouse(spark, data_dir)
    runs = run_each_delivery(
        warehouse.feed().drop("sent_at"),
        warehouse.table("deliveries"),
        warehouse.table("run_profiles"),
        new_output(spark),
    )
    return runs.select("delivery_id", *_RUN_COLUMNS, "unique_customers")


def export_feed(spark: SparkSession, data_dir: str) -> str:
    """Write the feed's fields to CSV in arrival order and return the output folder."""
    feed = (
        Warehouse(spark, data_dir).table("order_feed").select("row_pos", *FEED_FIELDS)
    )
    return str(
        export_csv(sort_rows(feed, ["row_pos"]).select(*FEED_FIELDS), _COMPRESSION)
    )


def new_output(spark: SparkSession) -> ReportFolder:
    """Create a scratch output folder for a run, with CSV compression enabled."""
    return ReportFolder(spark, str(scratch_folder(spark, "report")), _COMPRESSION)


def _land_uploads(spark: SparkSession, data_dir: str) -> str:
    # Offset the ids to be non-negative and zero-pad them so that file names sort in id order.
    unsigned_id = col("file_id").cast("decimal(20,0)") - lit(_MIN_ID)
    file_name = concat(lpad(unsigned_id.cast("string"), 20, "0"), lit(".csv"))
    folder = str(scratch_folder(spark, "uploads"))
    uploads = Warehouse(spark, data_dir).table("order_files")
    write_files(uploads.withColumn("file_name", file_name), folder)
    return folder


def _detail_rows(published: ReportSet) -> DataFrame:
    accepted_df = published.read("cleaned_orders")
    rejected_df = published.read("rejected_orders")
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)
