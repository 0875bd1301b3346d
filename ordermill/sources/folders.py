"""List and read whole files on executors.

Spark's file sources skip empty files and names that start with an underscore, and its streaming file
source also skips files with an old modification time. Such uploads must not be silently dropped, so
executors list and read them through Arrow instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from ordermill.operators.joins import get_shuffle_partitions
from ordermill.storage.paths import SharedPath

_MAX_FILES_PER_BATCH = 10_000
_MAX_BYTES_PER_BATCH = 32 * 1024 * 1024


def list_files(trigger_df: DataFrame, path: str) -> DataFrame:
    """Recursively list files at a path or glob, once per row of ``trigger_df`` (batch or stream).

    Only names that start with a dot are skipped, because writers use them for in-progress files.

    Returns:
        A DataFrame with each file's path on its file system as ``file_id`` and its modification
        time as ``received_at``.
    """
    file_system, pattern = SharedPath(trigger_df.sparkSession, str(path)).for_tasks()
    root = re.sub(r"/[^/]*[*?].*", "", pattern)

    def should_include(entry: fs.FileInfo) -> bool:
        matches_pattern = root == pattern or fnmatchcase(
            f"{entry.path}/", f"{pattern}/*"
        )
        return (
            entry.is_file
            and matches_pattern
            and "/." not in entry.path.removeprefix(root)
        )

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in range(sum(map(len, batches))):
            entries = file_system.get_file_info([root])
            if entries[0].type == fs.FileType.Directory:
                entries = file_system.get_file_info(
                    fs.FileSelector(root, recursive=True)
                )
            for files in batched(filter(should_include, entries), _MAX_FILES_PER_BATCH):
                mtimes = pa.array(
                    [info.mtime for info in files], pa.timestamp("us", "UTC")
                )
                paths = [info.path for info in files]
                yield pa.record_batch({"file_id": paths, "received_at": mtimes})

    return trigger_df.mapInArrow(scan_files, "file_id string, received_at timestamp")


def with_file_bytes(files_df: DataFrame, path: str) -> DataFrame:
    """Add ``file_bytes`` for the files listed at ``path``, or null if a file no longer exists."""
    spark = files_df.sparkSession
    file_system, _ = SharedPath(spark, str(path)).for_tasks()

    def read_file(file_path: str) -> bytes | None:
        try:
            with file_system.open_input_stream(file_path, compression=None) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for files_read, file_path in enumerate(batch["file_id"].to_pylist(), 1):
                contents.append(read_file(file_path))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _MAX_BYTES_PER_BATCH or files_read == len(batch):
                    chunk = batch[files_read - len(contents) : files_read]
                    yield chunk.append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    # Use an explicit partition count so AQE does not coalesce the small listing into one task.
    repartitioned_df = files_df.repartition(get_shuffle_partitions(spark), "file_id")
    return repartitioned_df.mapInArrow(
        read_partition, f"{files_df.schema.toDDL()}, file_bytes binary"
    )
