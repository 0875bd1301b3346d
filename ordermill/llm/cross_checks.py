"""DuckDB reference SQL for cross-checking the results of two queries on the same tables."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

REPEATED_PASSAGES_SQL = (_SQL_DIR / "repeated_passages.sql").read_text(encoding="utf-8")
BENCHMARK_OVERLAP_SQL = (_SQL_DIR / "benchmark_overlap.sql").read_text(encoding="utf-8")
