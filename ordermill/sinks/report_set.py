"""Atomically publish a run's artifacts as one report set.

Each attempt writes to its own directory, ``<output>/sets/run-<id>-<random>/<artifact>``, and becomes
current in a single commit. Readers never see mixed runs or partial output from a failed run, and
restarts need no cleanup. Earlier sets are retained so that in-progress reads can finish.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from ordermill.concurrency import run_concurrently
from ordermill.errors import ExportError
from ordermill.sinks.csv_files import read_csv, write_csv
from ordermill.storage.commits import CommitLog
from ordermill.storage.paths import ManagedFolders, SharedPath

# The only JSON artifact, with one object per run. All others are CSV.
RUN_SUMMARY = "run_summary"


@dataclass(frozen=True)
class ReportSet:
    """A complete, published set of artifacts."""

    folder: SharedPath
    schemas: Mapping[str, dict]

    def artifacts(self) -> dict[str, str]:
        """Return the path of each artifact found in the set, keyed by name."""
        return {name: str(self.folder / name) for name in self.folder.names()}

    def read(self, artifact: str) -> DataFrame:
        """Read an artifact using the schema it was written with."""
        spark = self.folder.spark
        schema = StructType.fromJson(self.schemas[artifact])
        if artifact == RUN_SUMMARY:
            return spark.read.schema(schema).json(str(self.folder / artifact))
        return read_csv(spark, str(self.folder / artifact), schema)

    def row_counts(self) -> DataFrame:
        """Read each ``artifact`` back from its files and return its ``row_count``."""
        count_dfs = (
            self.read(name).agg(
                lit(name).alias("artifact"), count("*").alias("row_count")
            )
            for name in self.schemas
        )
        return reduce(DataFrame.unionByName, count_dfs)


class ReportFolder:
    """An output directory that tracks the sets written through it. Pass it in place of a path.

    Attributes:
        compression: A codec for the CSV artifacts, such as ``gzip``. Defaults to uncompressed.
    """

    def __init__(
        self, spark: SparkSession, path: str, compression: str | None = None
    ) -> None:
        self.compression = compression
        self.root = SharedPath(spark, str(path))
        self.sets = ManagedFolders(self.root)

    def __str__(self) -> str:
        return str(self.root)

    def expire(self) -> None:
        """Delete superseded and failed sets created by this instance. Call it between runs."""
        _, entry = CommitLog(self.root / "commits").latest()
        self.sets.remove_all_but([entry["folder"]] if entry else [])


def publish(
    spark: SparkSession,
    output: str | ReportFolder,
    run_id: str,
    artifacts: Mapping[str, DataFrame],
) -> ReportSet:
    """Write all ``artifacts``, then commit them as the current report set in ``output``.

    Raises:
        ExportError: If a write fails. The previous set remains current.
    """
    target = output if isinstance(output, ReportFolder) else ReportFolder(spark, output)
    root = target.root
    entry = {
        "run_id": run_id,
        "folder": target.sets.create(f"sets/run-{quote(run_id, safe='')}-"),
        "schemas": {name: df.schema.jsonValue() for name, df in artifacts.items()},
    }
    folder = root / entry["folder"]
    commit_log = CommitLog(root / "commits")
    try:
        if root.is_file():
            raise NotADirectoryError("it is a file, not a folder")
        write = partial(_write, folder=folder, compression=target.compression)
        run_concurrently(
            spark, {name: partial(write, name, df) for name, df in artifacts.items()}
        )
        commit_log.add(commit_log.latest()[0] + 1, entry)
    except (OSError, Py4JJavaError, PySparkException) as error:
        raise ExportError(
            f"could not publish run {run_id} to {output}: {error}"
        ) from error
    return ReportSet(folder, entry["schemas"])


def current_set(spark: SparkSession, output: str | ReportFolder) -> ReportSet | None:
    """Return the latest report set published to ``output``, if any."""
    root = SharedPath(spark, str(output))
    _, entry = CommitLog(root / "commits").latest()
    return entry and ReportSet(root / entry["folder"], entry["schemas"])


def _write(
    artifact: str, table: DataFrame, folder: SharedPath, compression: str | None
) -> None:
    if artifact == RUN_SUMMARY:
        table.write.json(str(folder / artifact), ignoreNullFields=False)
    else:
        write_csv(table, str(folder / artifact), compression)
