"""Individual stages of the report job, for tracing how a value was parsed, validated or priced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode

from ordermill.functions.money import to_cents
from ordermill.model import ORDER_FIELDS, DuplicatePolicy, RunSettings
from ordermill.operators.normalize import normalize_orders
from ordermill.operators.pricing import drop_cent_columns
from ordermill.operators.rules import violated_rules
from ordermill.operators.validate import accept_orders
from ordermill.queries.runs import export_feed
from ordermill.sources.exports import read_orders
from ordermill.sources.warehouse import FEED_FIELDS, Warehouse

_TEXT_FIELDS = (
    "order_id",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "country",
)


def scan_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed to CSV and read it back with the job's reader."""
    return read_orders(spark, export_feed(spark, data_dir))


def scan_row_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last row position of each raw order id in the feed's CSV export."""
    position_aggs = F.min("row_pos").alias("first_row_pos"), F.max("row_pos").alias(
        "last_row_pos"
    )
    return scan_orders_csv(spark, data_dir).groupBy("order_id").agg(*position_aggs)


def scan_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's fields with null tokens converted to nulls and other values unchanged."""
    return Warehouse(spark, data_dir).feed().select("row_pos", *FEED_FIELDS)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the feed's id and label columns and convert blanks to nulls."""
    return normalize_orders(Warehouse(spark, data_dir).feed()).select(
        "row_pos", *_TEXT_FIELDS
    )


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows by raw and normalized status."""
    return _count_parsed_values(spark, data_dir, "status")


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows by raw and parsed order date."""
    return _count_parsed_values(spark, data_dir, "order_date")


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows by raw and parsed quantity and unit price."""
    return _count_parsed_values(spark, data_dir, "quantity", "unit_price")


def row_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each feed row into one row per violated rule, numbered in reporting order."""
    reasons = posexplode(violated_rules()).alias("place", "rule_name")
    violations = Warehouse(spark, data_dir).judged_feed().select("row_pos", reasons)
    return violations.select(
        "row_pos", (col("place") + 1).alias("reason_no"), "rule_name"
    )


def accepted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that pass all validation rules, before pricing."""
    return accept_orders(Warehouse(spark, data_dir).feed()).select(
        "row_pos", *ORDER_FIELDS
    )


def dedupe_first_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by order id, keeping the first valid row."""
    settings = RunSettings(duplicate_policy=DuplicatePolicy.FIRST_VALID)
    return accept_orders(Warehouse(spark, data_dir).feed(), settings).select(
        "order_id", "row_pos"
    )


def price_to_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted order's parsed unit price and its value in integer cents."""
    cents = to_cents(col("unit_price")).alias("unit_price_cents")
    return accepted_orders(spark, data_dir).select("row_pos", "unit_price", cents)


def gross_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted order's quantity, rounded unit price and gross revenue in cents."""
    return _select_priced_orders(
        spark, data_dir, "quantity", "unit_price", "gross_revenue_cents"
    )


def recognized_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted order's status and recognised revenue in cents."""
    return _select_priced_orders(spark, data_dir, "status", "revenue_cents")


def cents_to_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted order's gross and recognised revenue as currency amounts."""
    return _select_priced_orders(spark, data_dir, "gross_revenue", "sales_revenue")


def order_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted order's date and reporting month."""
    return _select_priced_orders(spark, data_dir, "order_date", "order_month")


def export_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the priced order history onto the columns of the cleaned orders export."""
    return drop_cent_columns(Warehouse(spark, data_dir).history())


def _count_parsed_values(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    normalized_df = normalize_orders(Warehouse(spark, data_dir).feed_with_raw_values())
    group_columns = [name for field in fields for name in (f"raw_{field}", field)]
    return normalized_df.groupBy(*group_columns).agg(count("*").alias("row_count"))


def _select_priced_orders(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return Warehouse(spark, data_dir).feed_orders().select("row_pos", *columns)
