"""Detect data entry errors in accepted orders that row-level validation cannot catch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, struct, when

from ordermill.functions.money import to_amount, to_cents
from ordermill.operators.joins import lookup
from ordermill.operators.pricing import gross_cents
from ordermill.operators.sequences import Previous, RunningSum, SlicedWindow

_DUPLICATE_MATCH_COLUMNS = ("customer_id", "product_id", "quantity", "unit_price")


def find_probable_duplicate_orders(
    orders: DataFrame, max_days_apart: int = 1
) -> DataFrame:
    """Find orders placed shortly after one with the same customer, product, quantity and price.

    Each order is compared only with the previous matching order. Cancelled orders are excluded.
    """
    candidates = orders.filter(col("status") != "cancelled").select(
        *_DUPLICATE_MATCH_COLUMNS, "order_date", "order_id"
    )
    match_window = SlicedWindow.of(
        candidates, _DUPLICATE_MATCH_COLUMNS, "order_date", "order_id"
    )
    days_apart = datediff("order_date", "previous.order_date")
    return (
        match_window.scan(previous=Previous(struct("order_id", "order_date")))
        .rows.filter(days_apart <= max_days_apart)
        .select(
            "order_id",
            col("previous.order_id").alias("previous_order_id"),
            "customer_id",
            "product_id",
            days_apart.alias("days_apart"),
            to_amount(gross_cents()).alias("gross_revenue"),
        )
    )


def compute_median_prices(orders: DataFrame, min_orders: int = 1) -> DataFrame:
    """Compute the exact lower median price of each product with at least ``min_orders`` orders."""
    order_counts = (
        orders.groupBy("product_id")
        .agg(count("*").alias("product_orders"))
        .filter(col("product_orders") >= min_orders)
    )
    histogram = orders.groupBy("product_id", "unit_price").count()
    prices = lookup(
        histogram, order_counts, ["product_id"], spread_by=["unit_price"], how="inner"
    )
    return (
        SlicedWindow.of(prices, ["product_id"], "unit_price")
        .scan(at_or_below=RunningSum(col("count")))
        .rows.filter(col("at_or_below") * 2 >= col("product_orders"))
        .groupBy("product_id", "product_orders")
        .agg(F.min("unit_price").alias("median_price"))
    )


def find_price_outliers(
    orders: DataFrame, factor: int = 5, min_orders: int = 10
) -> DataFrame:
    """Find orders priced more than ``factor`` times above or below their product's median."""
    price = col("unit_price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    difference_cents = col("quantity") * (to_cents(price) - to_cents(median))
    return (
        lookup(
            orders,
            compute_median_prices(orders, min_orders),
            ["product_id"],
            ["order_id"],
            how="inner",
        )
        .filter(direction.isNotNull())
        .select(
            "order_id",
            "product_id",
            price,
            median,
            "product_orders",
            direction.alias("direction"),
            to_amount(difference_cents).alias("gross_difference"),
        )
    )
