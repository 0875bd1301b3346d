"""Builders for small test DataFrames. All test orders are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.model import ORDER_FIELDS
from ordermill.operators.pricing import price_orders

VALID_ORDER = {
    "order_id": "A",
    "order_date": "2025-03-14",
    "customer_id": "ann",
    "product_id": "p1",
    "product_name": "Kettle",
    "category": "Kitchen",
    "quantity": "2",
    "unit_price": "7.50",
    "country": "NL",
    "status": "completed",
}
HEADER = ",".join(ORDER_FIELDS)
START = datetime(2025, 3, 1)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame from tuples or dicts and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    arrow_table = pa.Table.from_pylist(records, arrow_schema)
    return spark.createDataFrame(arrow_table, StructType.fromDDL(schema))


def raw_orders(
    spark: SparkSession, *overrides: dict, first_pos: int = 1, **column_types: str
) -> DataFrame:
    """Create one order per dict of ``VALID_ORDER`` overrides, with a unique id unless overridden."""
    rows = [
        {"row_pos": pos} | VALID_ORDER | {"order_id": f"O{pos}"} | override
        for pos, override in enumerate(overrides, first_pos)
    ]
    columns = dict.fromkeys(
        ["row_pos", *ORDER_FIELDS, *(name for row in rows for name in row)]
    )
    column_types = {
        "row_pos": "long",
        "delivery_id": "long",
        "sent_at": "timestamp_ntz",
    } | column_types
    return table(
        spark,
        ", ".join(f"`{name}` {column_types.get(name, 'string')}" for name in columns),
        rows,
    )


def history(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create accepted orders with typed columns."""
    typed_defaults = {
        "order_date": date(2024, 3, 14),
        "quantity": 2,
        "unit_price": Decimal("7.50"),
    }
    column_types = {
        "order_date": "date",
        "quantity": "long",
        "unit_price": "decimal(20,2)",
    }
    return raw_orders(
        spark, *(typed_defaults | override for override in overrides), **column_types
    ).drop("row_pos")


def priced_orders(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create accepted orders with pricing applied."""
    return price_orders(history(spark, *overrides))


def corrections(spark: SparkSession, *versions: tuple[int, float, dict]) -> DataFrame:
    """Create corrections to order ``A`` from (change id, hours after ``START``, overrides) tuples."""
    rows = (
        VALID_ORDER | {"change_id": change_id, "sent_at": at_hour(hours)} | override
        for change_id, hours, override in versions
    )
    fields = ", ".join(f"{name} string" for name in ORDER_FIELDS)
    return table(spark, f"change_id long, sent_at timestamp_ntz, {fields}", rows)


def at_hour(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def csv_record(**overrides: str) -> str:
    """Format ``VALID_ORDER`` with any overrides as a CSV record matching ``HEADER``."""
    return ",".join((VALID_ORDER | overrides).values())


def csv_bytes(*lines: str) -> bytes:
    return "".join(f"{line}\n" for line in lines).encode()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*(columns or "*"))
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(x is not None, x) for x in row],
    )


def collect_by_position(df: DataFrame, column: str) -> list:
    """Collect one column's values, ordered by ``row_pos``."""
    return [value for _, value in collect_sorted(df, "row_pos", column)]
