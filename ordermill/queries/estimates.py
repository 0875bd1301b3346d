"""Approximate queries based on sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ordermill.analytics import sketches
from ordermill.analytics.faults import estimate_issue_rates
from ordermill.operators.normalize import normalize_orders
from ordermill.sources.warehouse import Warehouse
from ordermill.storage.scratch import materialize


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers over a month/category cube from one stored sketch per pair."""
    keys = ["order_month", "category"]
    sketch_df = materialize(
        sketches.build_customer_sketches(Warehouse(spark, data_dir).history(), keys)
    )
    return sketches.estimate_customers(sketch_df, keys)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 order values per category. Quantiles are robust to outliers."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return sketches.estimate_order_value_quantiles(
        Warehouse(spark, data_dir).history(), "category", quantiles
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the order, customer and product ids that appear in at least 0.25% of feed rows."""
    orders = normalize_orders(Warehouse(spark, data_dir).feed())
    return sketches.find_frequent_values(
        orders, ["order_id", "customer_id", "product_id"], 0.0025
    )


def approx_known_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feed's order ids against a stored Bloom filter of historical order ids."""
    warehouse = Warehouse(spark, data_dir)
    bloom_filter = materialize(
        sketches.build_id_bloom_filter(warehouse.table("order_history"))
    )
    id_counts = (
        normalize_orders(warehouse.feed())
        .groupBy("order_id")
        .agg(count("order_id").alias("feed_rows"))
    )
    return sketches.probe_id_bloom_filter(
        id_counts.filter(col("feed_rows") > 0), bloom_filter
    )


def approx_issue_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's data quality issue rates from a 10% random sample."""
    return estimate_issue_rates(Warehouse(spark, data_dir).feed(), fraction=0.1)
