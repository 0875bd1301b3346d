"""Tests for reading and writing large CSV exports. Malformed test files are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from ordermill.sinks.csv_files import write_csv
from tests.building import table


@pytest.fixture
def export(tmp_path):
    def write_files(*contents: bytes) -> Path:
        for index, content in enumerate(contents):
            (tmp_path / f"{index:04d}.csv").write_bytes(content)
        return tmp_path

    return write_files


def test_writes_decimals_without_scientific_notation(spark, tmp_path):
    schema = "day date, amount decimal(20,2), number decimal(38,18)"
    numbers = [Decimal(0), Decimal("1e-18"), Decimal("-1200"), None]
    rows = [(date(2025, 1, 5), Decimal("12345678.90"), number) for number in numbers]
    write_csv(table(spark, schema, rows).coalesce(1), tmp_path / "out")
    (part_file,) = (tmp_path / "out").glob("part-*")
    assert part_file.read_text().splitlines() == [
        "day,amount,number",
        "2025-01-05,12345678.90,0",
        "2025-01-05,12345678.90,0.000000000000000001",
        "2025-01-05,12345678.90,-1200",
        "2025-01-05,12345678.90,",
    ]
