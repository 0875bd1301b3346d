"""Helpers that detect full-row shuffles by tracking a passthrough column in the query plan."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.building import raw_orders

PASSTHROUGH_COLUMN = "long_remark"
REJECTION_REASONS = ["duplicate_row;duplicate_order_id", "non_positive_quantity"]


def create_wide_orders_df(
    spark: SparkSession, first_pos: int = 1, **common_fields: object
) -> DataFrame:
    """Create two valid orders and two that are rejected with ``REJECTION_REASONS``."""
    row_overrides = (
        *({"order_id": order_id} for order_id in "AAC"),
        {"order_id": "B", "quantity": "0"},
    )
    rows = (
        {PASSTHROUGH_COLUMN: "ring twice"} | common_fields | overrides
        for overrides in row_overrides
    )
    return raw_orders(spark, *rows, first_pos=first_pos)


def get_formatted_plan(df: DataFrame) -> str:
    """Return the ``explain("formatted")`` output. Capturing stdout would mix concurrent writes."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def rows_shuffled(df: DataFrame) -> int:
    """Execute ``df`` and return the row count of its largest shuffle."""
    df.collect()
    row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([0-9.E+]+)", get_formatted_plan(df)
    )
    return max(int(float(count)) for count in row_counts)


@contextmanager
def without_wide_shuffles(*formats: str) -> Iterator[None]:
    """Assert that ``PASSTHROUGH_COLUMN`` is written in ``formats`` without being shuffled."""
    plans = []

    def with_plan_capture(write_method):
        def wrapper(writer, *args, **kwargs):
            if PASSTHROUGH_COLUMN in writer._df.columns:
                plans.append(get_formatted_plan(writer._df))
            return write_method(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as monkeypatch:
        for format_name in formats:
            monkeypatch.setattr(
                DataFrameWriter,
                format_name,
                with_plan_capture(getattr(DataFrameWriter, format_name)),
            )
        yield
    assert plans
    assert not re.search(
        rf"\) Exchange\nInput .*{PASSTHROUGH_COLUMN}", "\n".join(plans)
    )
