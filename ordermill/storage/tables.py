"""Parquet tables with atomic multi-table commits, applied one load at a time.

A load writes new files and then commits each table's file list. Data files are immutable, so an
interrupted load leaves the previous snapshot readable. The commit also records the load, which
makes retries idempotent. A load rewrites only the files that contain a changed key, and compacts
the files of small loads once enough have accumulated.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from ordermill.concurrency import run_concurrently
from ordermill.operators.joins import semi_join
from ordermill.storage.commits import CommitLog
from ordermill.storage.paths import ManagedFolders, SharedPath
from ordermill.storage.scratch import (
    HIGH_COMPRESSION_OPTIONS,
    materialize,
    scratch_scope,
)

_PARTITION_COLUMN = "stored_period"
_SMALL_LOAD_BYTES = 128 * 1024 * 1024
MAX_SMALL_LOADS = 8


@dataclass(frozen=True)
class Append:
    """Append rows to a table. For a partitioned table, ``period`` gives each row's month or day.

    Attributes:
        dense: Use higher compression. Avoid for tables that are broadcast based on file size alone.
    """

    rows: DataFrame
    period: Column | None = None
    dense: bool = False


@dataclass(frozen=True)
class Replace:
    """Replace all rows of a table."""

    rows: DataFrame
    period: Column | None = None
    dense: bool = False


@dataclass(frozen=True)
class Upsert:
    """Update or insert rows by their unique ``keys``.

    Attributes:
        found_in: The only partitions that can contain these keys, if known. Used for pruning.
    """

    rows: DataFrame
    period: Column
    keys: Sequence[str]
    found_in: Collection[str] | None = None
    dense: bool = False


Change = Append | Replace | Upsert


@dataclass(frozen=True)
class Snapshot:
    """The state of all tables as of a commit. ``files`` holds each table's file paths and sizes."""

    root: SharedPath
    number: int = 0
    schemas: dict[str, dict] = field(default_factory=dict)
    files: dict[str, dict[str, int]] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)

    def read(
        self, table_name: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        if table_name not in self.schemas:
            raise LookupError(
                f"no load has written the table {table_name} to {self.root}"
            )
        selected_files = (
            file
            for file in self.files[table_name]
            if partitions is None or _parse_partition_value(file) in partitions
        )
        return self.read_files(table_name, selected_files)

    def read_files(self, table_name: str, files: Iterable[str]) -> DataFrame:
        """Read the given data files using the table's schema."""
        reader = self.root.spark.read.schema(
            StructType.fromJson(self.schemas[table_name])
        )
        return reader.parquet(*(str(self.root / file) for file in files))

    def get(self, table_name: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist yet."""
        return self.read(table_name) if table_name in self.schemas else None

    def periods_changed_since(self, previous: Snapshot, table_name: str) -> list[str]:
        """Return the table's partitions whose files differ between the two snapshots."""
        return sorted(
            set(
                map(
                    _parse_partition_value,
                    self.files[table_name].keys() ^ previous.files[table_name].keys(),
                )
            )
        )


class TableStore:
    """A set of tables stored under one root directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = SharedPath(spark, str(path))
        self.log = CommitLog(self.root / "commits")
        self._written = ManagedFolders(self.root)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, which is isolated from later loads."""
        version, entry = self.log.latest()
        return Snapshot(self.root, version, **(entry or {}))

    def read(self, table_name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(table_name)

    def load(
        self,
        load_id: str,
        plan_changes: Callable[[Snapshot], Mapping[str, Change]],
        batch: int = 0,
        verify: Callable[[Snapshot], None] | None = None,
    ) -> bool:
        """Apply a load exactly once. Return False if it was already applied or has no changes.

        Args:
            plan_changes: Returns the change to each table, given the snapshot before the load.
            batch: Increasing batch number for loads that share an id, such as a stream's.
            verify: Validates the new snapshot before it is committed, and raises to abort the load.
        """
        snapshot = self.snapshot()
        if snapshot.loads.get(load_id, -1) >= batch:
            return False
        with scratch_scope(self.spark):
            if not (changes := plan_changes(snapshot)):
                return False
            write_tasks = {
                name: partial(self._write, snapshot, name, changes[name])
                for name in changes
            }
            schemas = {
                name: change.rows.schema.jsonValue() for name, change in changes.items()
            }
            entry = {
                "schemas": schemas | snapshot.schemas,
                "files": snapshot.files | run_concurrently(self.spark, write_tasks),
                "loads": snapshot.loads | {load_id: batch},
            }
            if verify is not None:
                verify(Snapshot(self.root, snapshot.number + 1, **entry))
        self.log.add(snapshot.number + 1, entry)
        return True

    def compact(self, table_name: str, partition_expr: Column | None = None) -> None:
        """Rewrite a whole table into evenly sized files."""

        def plan_compaction(snapshot: Snapshot) -> dict[str, Change]:
            return {
                table_name: Replace(
                    snapshot.read(table_name).hint("rebalance"), partition_expr
                )
            }

        self.load("compaction", plan_compaction, batch=self.snapshot().number)

    def expire(self) -> None:
        """Delete files written by this instance that the latest snapshot no longer references.

        Call this between loads. Earlier snapshots cannot be read afterwards.
        """
        table_files = self.snapshot().files.values()
        self._written.remove_all_but({file for files in table_files for file in files})

    def _write(
        self, snapshot: Snapshot, table_name: str, change: Change
    ) -> dict[str, int]:
        """Write one change and return the table's resulting file paths and sizes."""
        _require_compatible_layout(snapshot, table_name, change)
        df = change.rows
        files = (
            {} if isinstance(change, Replace) else snapshot.files.get(table_name, {})
        )
        files_to_rewrite = _find_files_to_compact(files)
        if isinstance(change, Upsert) and files:
            df = materialize(df)
            files_to_rewrite |= _find_files_with_keys(
                snapshot.read(table_name, change.found_in), df, change.keys
            )
        if files_to_rewrite:
            retained_df = snapshot.read_files(table_name, files_to_rewrite)
            if isinstance(change, Upsert):
                retained_df = retained_df.join(df, list(change.keys), "left_anti")
            df = df.unionByName(retained_df)

        output_dir = self._written.create(f"tables/{table_name}/")
        if change.period is None:
            writer = (df.hint("rebalance") if files_to_rewrite else df).write
        else:
            # Rebalancing coalesces small partitions into few files and splits skewed ones.
            partitioned_df = df.withColumn(_PARTITION_COLUMN, change.period).hint(
                "rebalance", _PARTITION_COLUMN
            )
            writer = partitioned_df.write.partitionBy(_PARTITION_COLUMN)
        writer.options(**(HIGH_COMPRESSION_OPTIONS if change.dense else {})).parquet(
            str(self.root / output_dir)
        )
        new_files = {
            f"{output_dir}/{file}": size
            for file, size in (self.root / output_dir).data_files()
        }
        return {
            file: size for file, size in files.items() if file not in files_to_rewrite
        } | new_files


def _find_files_with_keys(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> set[str]:
    """Return files containing a ``source_df`` key, as ``tables/<table>/<load>/<partition>/<file>``."""
    if not target_df.inputFiles():
        return set()
    file_keys_df = target_df.select(
        *keys, substring_index("_metadata.file_path", "/", -5).alias("_file")
    )
    matched_files_df = (
        semi_join(file_keys_df, source_df, keys).select("_file").distinct()
    )
    return {unquote(file) for (file,) in matched_files_df.collect()}


def _find_files_to_compact(files: Mapping[str, int]) -> set[str]:
    """Return the files of small loads in partitions with at least ``MAX_SMALL_LOADS`` such loads."""
    dir_sizes = Counter()
    for file, size in files.items():
        dir_sizes[dirname(file)] += size
    partition_by_small_dir = {
        dirname(file): _parse_partition_value(file)
        for file in files
        if dir_sizes[dirname(file)] < _SMALL_LOAD_BYTES
    }
    small_load_counts = Counter(partition_by_small_dir.values())
    return {
        file
        for file in files
        if small_load_counts[partition_by_small_dir.get(dirname(file))]
        >= MAX_SMALL_LOADS
    }


def _require_compatible_layout(
    snapshot: Snapshot, table_name: str, change: Change
) -> None:
    if table_name not in snapshot.schemas:
        return
    existing_columns = {
        column.simpleString()
        for column in StructType.fromJson(snapshot.schemas[table_name])
    }
    if schema_diff := existing_columns ^ {
        column.simpleString() for column in change.rows.schema
    }:
        raise ValueError(
            f"columns differ from the stored table {table_name}: {sorted(schema_diff)}"
        )
    if any(
        bool(_parse_partition_value(file)) == (change.period is None)
        for file in snapshot.files[table_name]
    ):
        raise ValueError(
            f"the table {table_name} must be stored by month or day either always or never"
        )


def _parse_partition_value(file: str) -> str:
    return dirname(file).partition(f"/{_PARTITION_COLUMN}=")[2]
