"""DuckDB reference SQL that computes the expected query results from the warehouse tables.

The statements are written for clarity, with plain windows and joins, and share no code with the
Spark jobs. A SQL file declares its dependencies with a ``-- uses: first, second`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def cross_check_sql(name: str) -> str:
    """Build the query in ``sql/<name>.sql``, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{step} AS (\n{_read_sql(step)})" for step in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_cross_check(name: str) -> bool:
    """Return whether a reference SQL file exists for ``name``."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name``."""
    match = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    dependencies = [
        step
        for dep in (match[1].split(", ") if match else ())
        for step in _resolve_dependencies(dep)
    ]
    return list(dict.fromkeys([*dependencies, name]))
