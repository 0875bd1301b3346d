"""Queries that train models on the warehouse data and return their predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, isnull

from ordermill.models import cancellations
from ordermill.models.anomalies import score_orders
from ordermill.models.categories import suggest_categories
from ordermill.models.forecast import forecast_orders
from ordermill.models.repairs import suggest_repairs
from ordermill.models.segments import segment_customers
from ordermill.operators.normalize import normalize_orders
from ordermill.queries.history import AS_OF_DATE
from ordermill.sources.warehouse import Warehouse
from ordermill.storage.scratch import materialize


def suggest_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category from the history per feed product name, and count rows missing one."""
    warehouse = Warehouse(spark, data_dir)
    missing_counts = (
        normalize_orders(warehouse.feed())
        .groupBy("product_name")
        .agg(count_if(isnull("category")).alias("missing_rows"))
    )
    return suggest_categories(
        materialize(missing_counts).dropna(), warehouse.table("order_history")
    )


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cancellation risk and expected revenue for orders from 2024-07-01 onwards."""
    return cancellations.score_cancellation_risk(
        Warehouse(spark, data_dir).history(), date(2024, 7, 1)
    )


def category_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily orders per category for 1-28 October 2024."""
    return forecast_orders(
        Warehouse(spark, data_dir).history(), "category", date(2024, 9, 30)
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and revenue on ``AS_OF_DATE``."""
    return segment_customers(Warehouse(spark, data_dir).history(), AS_OF_DATE)


def suspicious_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for historical orders to find errors that validation rules miss."""
    return score_orders(Warehouse(spark, data_dir).history())


def suggest_row_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a replacement value with a confidence score for each invalid field in the feed."""
    warehouse = Warehouse(spark, data_dir)
    return suggest_repairs(
        warehouse.feed(), warehouse.corrections(), warehouse.table("deliveries")
    )
