"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A table that is read several times is written once as Parquet. Unlike a cache, it survives executor
loss, supports column pruning on later reads, and has a known rather than estimated size.
"""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordermill.concurrency import run_concurrently
from ordermill.errors import SettingError
from ordermill.storage.paths import SharedPath

# Writer options for large tables. Parquet v2 uses delta encoding for positions and IDs.
HIGH_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.dictionary.page.size": 8 * 1024 * 1024,
}

_SCOPE: ContextVar[SharedPath | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> SharedPath:
    """Return a unique scratch path that all executors can access.

    Inside a ``scratch_scope``, it is deleted when the scope exits. Otherwise it is retained, like
    Spark's own checkpoints, because a lazily evaluated DataFrame may still read from it.
    """
    return _scratch_root(spark) / f"{prefix}-{uuid4().hex}"


def persistent_folder(spark: SparkSession, prefix: str) -> SharedPath:
    """Return a unique path in the checkpoint directory, exempt from ``scratch_scope`` cleanup."""
    return _checkpoint_root(spark) / f"{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store a job's scratch tables in one temporary directory and delete it on exit."""
    with _scratch_root(spark).temporary_folder() as temp_dir:
        token = _SCOPE.set(temp_dir)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def materialize(
    table: DataFrame, folder: SharedPath | None = None, dense: bool = False
) -> DataFrame:
    """Eagerly write ``table`` to scratch storage and read it back, truncating its lineage.

    Args:
        folder: A new ``scratch_folder``, for callers that need to measure the output files.
        dense: Use higher compression. Avoid it for tables broadcast based on file size alone.
    """
    folder = folder or scratch_folder(table.sparkSession, "table")
    table.write.options(**(HIGH_COMPRESSION_OPTIONS if dense else {})).parquet(
        str(folder)
    )
    return table.sparkSession.read.schema(table.schema).parquet(str(folder))


def materialize_all(
    spark: SparkSession, tables: Mapping[str, DataFrame], dense: bool = False
) -> dict[str, DataFrame]:
    """Materialize independent tables concurrently."""
    write_tasks = {
        name: partial(materialize, df, dense=dense) for name, df in tables.items()
    }
    return run_concurrently(spark, write_tasks)


def _scratch_root(spark: SparkSession) -> SharedPath:
    return _SCOPE.get() or _checkpoint_root(spark)


def _checkpoint_root(spark: SparkSession) -> SharedPath:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise SettingError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="ordermill-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
        root = sc.getCheckpointDir()
    return SharedPath(spark, root)
