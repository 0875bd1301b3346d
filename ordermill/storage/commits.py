"""A versioned commit log of small JSON files. The latest entry defines the current state.

Spark commits one table at a time. Jobs that update several tables write them to a new directory and
then append one log entry, so the changes become visible atomically. A commit renames only a single
file, which object stores also support. Each log assumes a single writer at a time.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from ordermill.storage.paths import SharedPath


@dataclass(frozen=True)
class CommitLog:
    """A commit log stored in one directory, with versions starting at 1."""

    folder: SharedPath

    def latest(self) -> tuple[int, dict[str, Any] | None]:
        """Return the latest commit's version and entry, or ``(0, None)`` if the log is empty."""
        file_name = self.folder.last_name("*.json")
        if file_name is None:
            return 0, None
        version = int(file_name.removesuffix(".json"))
        return version, json.loads(self._file(version).read_text())

    def add(self, version: int, entry: dict[str, Any]) -> None:
        """Commit ``entry``. Fails if another writer has already committed ``version``."""
        temp_path = self.folder / f"_draft-{uuid4().hex}"
        temp_path.create_text(json.dumps(entry))
        temp_path.rename_to(self._file(version))

    def _file(self, version: int) -> SharedPath:
        return self.folder / f"{version:012d}.json"
