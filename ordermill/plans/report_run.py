"""The report job: read, validate, quarantine, price, summarise, reconcile and publish."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from secrets import token_hex
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordermill.errors import QualityGateError
from ordermill.model import DEFAULT_LAYOUT, DEFAULT_SETTINGS, RowLayout, RunSettings
from ordermill.operators.gates import passes_gates
from ordermill.operators.pricing import drop_cent_columns
from ordermill.operators.reconcile import control_totals, require_reconciled
from ordermill.operators.report import compute_run_metrics
from ordermill.operators.sorting import sort_rows
from ordermill.operators.summaries import SUMMARIES, build_summaries, format_for_export
from ordermill.plans.judging import ValidationResult, validate_and_price
from ordermill.sinks.report_set import RUN_SUMMARY, ReportFolder, ReportSet, publish
from ordermill.sources.exports import read_orders
from ordermill.sources.uploads import (
    extra_column_names,
    find_extra_fields,
    inspect_uploads,
    read_upload_folder,
    refusal_cause,
    upload_records,
)
from ordermill.storage.scratch import materialize, materialize_all, scratch_scope

Output = str | ReportFolder

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunMetadata:
    """Metadata that identifies a run in its report and logs."""

    run_id: str
    source: str
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    @classmethod
    def start(cls, source: str, run_id: str | None = None) -> RunMetadata:
        """Create metadata for a new run and log its start. Generated ids sort chronologically."""
        metadata = cls(
            run_id or f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{token_hex(3)}", str(source)
        )
        metadata.log("started on %s", source)
        return metadata

    def log(self, message: str, *values: object) -> None:
        """Log a progress message prefixed with the run id."""
        _LOG.info("run %s: " + message, self.run_id, *values)

    def columns(self) -> list[Column]:
        """Return the metadata as literal columns, using the current time as the completion time."""
        now = datetime.now(UTC)
        metadata = {
            "run_id": self.run_id,
            "started_at": self.started_at.isoformat(),
            "completed_at": now.isoformat(),
            "duration_seconds": round((now - self.started_at).total_seconds(), 3),
            "source": self.source,
        }
        return [lit(value).alias(name) for name, value in metadata.items()]


@dataclass(frozen=True)
class PreparedRun:
    """The computed tables of a run, or of a batch of runs, before anything is published."""

    layout: RowLayout
    verdicts: ValidationResult
    summaries: Mapping[str, DataFrame]

    def reconcile(self) -> None:
        """Raise ``ReconciliationError`` unless every summary matches the orders' control totals."""
        run_keys = self.layout.run_keys
        require_reconciled(
            control_totals(self.verdicts.orders, run_keys), self.summaries, run_keys
        )

    def artifacts(self, metadata: RunMetadata) -> dict[str, DataFrame]:
        """Return the seven artifacts keyed by name, sorted and without internal columns."""
        layout = self.layout
        run_keys = self.layout.run_keys
        validation = self.verdicts
        detail_tables = {
            "cleaned_orders": drop_cent_columns(validation.orders),
            "rejected_orders": validation.quarantine,
        }
        tables = {
            name: sort_rows(df.drop(*layout.metadata), layout.row_key)
            for name, df in detail_tables.items()
        }
        for name, summary in self.summaries.items():
            tables[SUMMARIES[name].artifact] = format_for_export(
                name, summary, run_keys, stored=True
            )
        metrics = compute_run_metrics(validation.rows, self.summaries, run_keys)
        return tables | {RUN_SUMMARY: metrics.select(*metadata.columns(), "*")}

    def publish(
        self, output: Output, metadata: RunMetadata, **extra_tables: DataFrame
    ) -> ReportSet:
        """Reconcile the summaries, then publish the artifacts and ``extra_tables`` as one set."""
        self.reconcile()
        metadata.log("summaries agree with the orders")
        spark = self.verdicts.rows.sparkSession
        published = publish(
            spark, output, metadata.run_id, self.artifacts(metadata) | extra_tables
        )
        metadata.log(
            "published %s to %s", ", ".join(published.schemas), published.folder
        )
        return published


@dataclass(frozen=True)
class RunResult:
    """The summary report and published report set of a completed run."""

    report: dict[str, Any]
    published: ReportSet


def prepare_run(
    raw_df: DataFrame,
    settings: RunSettings = DEFAULT_SETTINGS,
    layout: RowLayout = DEFAULT_LAYOUT,
) -> PreparedRun:
    """Validate, price and summarise the raw orders.

    The validated rows and summaries are materialized, so validation runs only once and the same
    summary data is both reconciled and published.
    """
    validation = validate_and_price(raw_df, settings, layout)
    summaries = build_summaries(validation.orders, layout.run_keys, stored=True)
    return PreparedRun(
        layout, validation, materialize_all(raw_df.sparkSession, summaries, dense=True)
    )


def prepare_export(
    spark: SparkSession, input_path: str, settings: RunSettings = DEFAULT_SETTINGS
) -> PreparedRun:
    """Call ``prepare_run`` on CSV input. Date format detection, if enabled, runs per file."""
    if not settings.detect_dates:
        return prepare_run(read_orders(spark, input_path), settings)
    layout = RowLayout(metadata=("source_file",), export_keys=("source_file",))
    return prepare_run(
        read_orders(spark, input_path, file_column="source_file"), settings, layout
    )


def run_report(
    spark: SparkSession,
    input_path: str,
    output: Output,
    run_id: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> RunResult:
    """Run the full job on a CSV export and publish its seven artifacts to the ``output`` folder.

    Raises:
        InputError, SchemaError: The input is invalid. Nothing is published.
        ReconciliationError: A summary does not match the control totals. Nothing is published.
        ExportError: Publishing failed. The previous report set is still current.
        QualityGateError: Everything is published, but too many rows were rejected.
    """
    metadata = RunMetadata.start(input_path, run_id)
    with scratch_scope(spark):
        published = prepare_export(spark, input_path, settings).publish(
            output, metadata
        )
    return _evaluate_quality_gates(published, metadata, settings)


def run_table_report(
    raw_df: DataFrame,
    output: Output,
    run_id: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
    position: Sequence[str] = DEFAULT_LAYOUT.position,
    source: str = "table",
    export_keys: Sequence[str] = (),
) -> RunResult:
    """Like ``run_report``, for a DataFrame of string or typed columns ordered by ``position``.

    Args:
        export_keys: Columns that identify each row's source export for date format detection.
            They are treated as metadata, not as order fields.
    """
    metadata = RunMetadata.start(source, run_id)
    layout = RowLayout(
        tuple(position), metadata=tuple(export_keys), export_keys=tuple(export_keys)
    )
    with scratch_scope(raw_df.sparkSession):
        published = prepare_run(raw_df, settings, layout).publish(output, metadata)
    return _evaluate_quality_gates(published, metadata, settings)


def run_folder_report(
    spark: SparkSession,
    folder: str,
    output: Output,
    run_id: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
    extra_fields: Sequence[str] = (),
    keep_extra_columns: bool = False,
) -> RunResult:
    """Like ``run_report``, for a folder of uploaded files with differing headers.

    Valid files are combined into one input in file name order. Rejected files are listed with
    their rejection reason in an eighth artifact, ``refused_files``.

    Args:
        extra_fields: Fields outside the order schema to preserve as separate columns.
        keep_extra_columns: Preserve every extra column found in a valid file. A ninth artifact,
            ``extra_columns``, maps each source ``column_name`` to its ``published_as`` name.
    """
    metadata = RunMetadata.start(folder, run_id)
    layout = RowLayout(position=("file_name", "record_no"), export_keys=("file_name",))
    with scratch_scope(spark):
        files = materialize(inspect_uploads(read_upload_folder(spark, folder)))
        rejected_files = files.select(
            "file_name", refusal_cause().alias("cause")
        ).dropna()
        extra_tables = {"refused_files": rejected_files.orderBy("file_name")}
        if keep_extra_columns:
            extra_columns = sorted({*extra_fields, *find_extra_fields(files)})
            records = upload_records(files, "file_name", extra_columns).drop(
                "other_fields"
            )
            name_mapping = {
                "column_name": extra_columns,
                "published_as": extra_column_names(extra_columns),
            }
            schema = pa.schema(dict.fromkeys(name_mapping, pa.string()))
            extra_tables["extra_columns"] = spark.createDataFrame(
                pa.table(name_mapping, schema)
            )
        else:
            records = upload_records(files, "file_name", extra_fields)
        run = prepare_run(materialize(records), settings, layout)
        published = run.publish(output, metadata, **extra_tables)
    return _evaluate_quality_gates(published, metadata, settings)


def _evaluate_quality_gates(
    published: ReportSet, metadata: RunMetadata, settings: RunSettings
) -> RunResult:
    """Read back the published report and raise ``QualityGateError`` if it fails a quality gate."""
    passed = passes_gates(settings.strict, settings.max_rejection_rate)
    # Unlike collect(), Arrow preserves the entry order of the breakdown maps.
    summary_table = published.read(RUN_SUMMARY).withColumn("passed", passed).toArrow()
    (report,) = summary_table.to_pylist(maps_as_pydicts="strict")
    message = f"rejected {report['rejected_records']} of {report['total_orders']} rows"
    metadata.log("%s, by rule: %s", message, report["issue_counts"])
    if not report.pop("passed"):
        raise QualityGateError(
            f"run {metadata.run_id} {message}, see {published.folder}"
        )
    return RunResult(report, published)
