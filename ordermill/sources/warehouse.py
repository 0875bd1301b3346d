"""Read the order warehouse's Parquet tables, stored as ``<folder>/<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.model import ORDER_FIELDS, RowLayout
from ordermill.operators.normalize import nullify_missing_tokens
from ordermill.operators.pricing import price_orders
from ordermill.operators.schema import require_order_columns
from ordermill.operators.validate import accept_orders, validate_orders

EXTRA_FIELDS = ("sales_channel", "note")
FEED_FIELDS = (*ORDER_FIELDS, *EXTRA_FIELDS)
FEED_LAYOUT = RowLayout(
    metadata=("delivery_id", "sent_at"), export_keys=("delivery_id",)
)
_RAW_COLUMN_NAMES = {name: f"raw_{name}" for name in ORDER_FIELDS}


@dataclass(frozen=True)
class Warehouse:
    """Lazy views of the tables in one directory. See the README for their schemas."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table without applying any transformations."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def feed(self) -> DataFrame:
        """Read the delivered CSV records, replacing missing-value tokens with nulls."""
        return as_csv_records(self.table("order_feed"))

    def feed_fields(self) -> DataFrame:
        """Return the feed as input for a report run: ``row_pos`` and the source fields."""
        return self.feed().drop(*FEED_LAYOUT.metadata)

    def judged_feed(self) -> DataFrame:
        """Validate all feed rows as a single run with default settings."""
        return validate_orders(self.feed(), layout=FEED_LAYOUT)

    def feed_with_raw_values(self) -> DataFrame:
        """Read the feed, preserving each order field's original value as ``raw_<field>``."""
        raw_df = self.table("order_feed")
        raw_cols = {raw_name: col(name) for name, raw_name in _RAW_COLUMN_NAMES.items()}
        return nullify_missing_tokens(
            raw_df.withColumns(raw_cols), FEED_LAYOUT.fields(raw_df)
        )

    def judged_feed_with_raw_values(self) -> DataFrame:
        """Validate the feed, passing the ``raw_<field>`` columns through unchanged."""
        layout = FEED_LAYOUT.carrying(*_RAW_COLUMN_NAMES.values())
        return validate_orders(self.feed_with_raw_values(), layout=layout)

    def feed_orders(self) -> DataFrame:
        """Return the accepted feed rows with revenue columns."""
        return price_orders(accept_orders(self.feed(), layout=FEED_LAYOUT))

    def history(self) -> DataFrame:
        """Return the orders accepted by earlier runs, with revenue columns."""
        return price_orders(self.table("order_history"))

    def corrections(self) -> DataFrame:
        """Read the resubmitted orders, replacing missing-value tokens with nulls."""
        return as_csv_records(self.table("order_corrections"))


def as_csv_records(df: DataFrame) -> DataFrame:
    """Validate the columns of batch or streaming CSV records and nullify missing-value tokens."""
    require_order_columns(df.columns)
    return nullify_missing_tokens(
        df, [name for name, dtype in df.dtypes if dtype == "string"]
    )
