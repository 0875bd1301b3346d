"""Extract uploads stored in a table to a directory of files."""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from ordermill.storage.paths import SharedPath


def write_files(uploads_df: DataFrame, folder: str) -> None:
    """Write each row's ``file_bytes`` to ``folder`` under its unique ``file_name``, byte for byte.

    Spark has no raw file writer, so executors write through Arrow. Each file is written to a hidden
    temporary path and then renamed, so task retries are idempotent. Rows with null ``file_bytes``
    are skipped.

    Args:
        folder: A Spark path on a file system that Arrow also supports.
    """
    file_system, root = SharedPath(uploads_df.sparkSession, str(folder)).for_tasks()
    file_system.create_dir(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["file_bytes"]
            ):
                if "/" in name or name.startswith("."):
                    raise ValueError(f"not a plain, visible file name: {name!r}")
                temp_path = f"{root}/.{uuid4().hex}"
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{root}/{name}")
            yield batch.select(["file_name"])

    files_df = uploads_df.filter(isnotnull("file_bytes")).select(
        "file_name", "file_bytes"
    )
    files_df.mapInArrow(write_partition, "file_name string").write.format("noop").mode(
        "append"
    ).save()
