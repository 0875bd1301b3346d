"""Lightweight file operations on any file system that Spark can read and write."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from pathlib import PurePosixPath
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A path resolved through the session's Hadoop configuration, like any Spark path."""

    spark: SparkSession
    location: str

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def for_tasks(self) -> tuple[fs.FileSystem, str]:
        """Return an Arrow file system and path for executors. Hadoop resolves a missing scheme."""
        uri = self._file_system.makeQualified(self._path).toUri()
        if uri.getScheme() == "file":
            return fs.LocalFileSystem(), uri.getPath()
        return fs.FileSystem.from_uri(uri.toString().replace("s3a://", "s3://", 1))

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._file_system.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._file_system.getContentSummary(self._path).getLength()

    def part_count(self) -> int:
        """Count the Spark part files in this directory."""
        return len(self._file_system.globStatus((self / "part-*")._path))

    def data_files(self) -> list[tuple[str, int]]:
        """List the relative path and size of each data file in this directory and its partitions."""
        return [
            ("/".join(entry.getPath().toString().split("/")[-depth:]), entry.getLen())
            for depth, pattern in enumerate(("part-*", "*=*/part-*"), 1)
            for entry in self._file_system.globStatus((self / pattern)._path) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name that matches a glob pattern, if any."""
        matches = self._file_system.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, excluding those Spark treats as hidden."""
        names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write a small UTF-8 file. Fails if it already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: SharedPath) -> None:
        """Rename this file. Fails if ``target`` already exists."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(f"cannot create {target}")

    @contextmanager
    def temporary_folder(self) -> Iterator[SharedPath]:
        """Create a randomly named subdirectory and delete it on exit."""
        temp_dir = self / f"job-{uuid4().hex}"
        self._file_system.mkdirs(temp_dir._path)
        try:
            yield temp_dir
        finally:
            self._file_system.delete(temp_dir._path, True)


class ManagedFolders:
    """Directories under a root that only the instance that allocated them can delete.

    Their names are random and tracked only in memory, so directories created by other processes or
    users are never deleted, regardless of commit contents or arguments.
    """

    def __init__(self, root: SharedPath) -> None:
        self._root, self._made = root, []

    def create(self, prefix: str) -> str:
        """Allocate a unique output directory name and return its relative path."""
        self._made.append(name := f"{prefix}{uuid4().hex}")
        return name

    def remove_all_but(self, keep_paths: Collection[str]) -> None:
        """Delete this instance's directories and their data files, except for ``keep_paths``."""
        parent_dirs = {
            str(parent) for path in keep_paths for parent in PurePosixPath(path).parents
        }
        for name in [name for name in self._made if name not in keep_paths]:
            if name in parent_dirs:
                candidates = [
                    f"{name}/{file}" for file, _ in (self._root / name).data_files()
                ]
            else:
                candidates = [name]
                self._made.remove(name)
            for path in (
                self._root / entry for entry in candidates if entry not in keep_paths
            ):
                path._file_system.delete(path._path, True)
