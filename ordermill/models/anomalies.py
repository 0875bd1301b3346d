"""Anomaly scoring of accepted orders against product and customer baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    greatest,
    least,
    lit,
    log,
    log1p,
    lower,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ordermill.operators.joins import lookup
from ordermill.operators.report import argmax_label

# Minimum spread on the log scale, so that a product with a constant price or quantity does not
# have every discount or second unit flagged as an anomaly.
_MIN_SPREAD = {"price": 0.15, "quantity": 0.7}
# Deviations are scored with a Student's t-distribution because real orders are heavy-tailed.
_DEGREES_OF_FREEDOM = 3
_QUARTILES = [0.25, 0.5, 0.75]
_OUTPUT_FIELDS = (
    "order_id",
    "customer_id",
    "product_id",
    "category",
    "quantity",
    "unit_price",
    "country",
)


def score_orders(orders: DataFrame) -> DataFrame:
    """Compute each priced order's ``suspicion_score`` and its largest component, ``main_signal``.

    The score is the sum of four components. Each is the negative log-likelihood ratio of the
    order's value to the typical value, so a typical order scores 0:

    * ``price``: against the product's median price;
    * ``quantity``: against the product's or the customer's median, whichever scores lower;
    * ``category``: against the product's most frequent category;
    * ``country``: against the customer's most frequent country.
    """
    df = orders.withColumns(
        {"log_price": log(F.col("unit_price") + 0.01), "log_quantity": log("quantity")}
    )
    products = _compute_baselines(df, "product_id", ["price", "quantity"], "category")
    customers = _compute_baselines(df, "customer_id", ["quantity"], "country")
    df = lookup(
        df, products.toDF("product_id", "product"), ["product_id"], ["order_id"]
    )
    df = lookup(
        df, customers.toDF("customer_id", "customer"), ["customer_id"], ["order_id"]
    )

    product = F.col("product")
    customer = F.col("customer")
    scores = {
        "price": _deviation(product, "price"),
        "quantity": least(
            _deviation(product, "quantity"), _deviation(customer, "quantity")
        ),
        "category": _rarity(product, "category"),
        "country": _rarity(customer, "country"),
    }
    columns = {name: F.col(f"{name}_surprise") for name in scores}
    top_signal = greatest(
        *(
            struct(col.alias("size"), lit(name).alias("name"))
            for name, col in columns.items()
        )
    )
    return (
        df.select(
            *_OUTPUT_FIELDS,
            *(
                zeroifnull(score).alias(f"{name}_surprise")
                for name, score in scores.items()
            ),
        )
        .withColumn("suspicion_score", sum(columns.values()))
        .withColumn("main_signal", when(top_signal["size"] > 0, top_signal["name"]))
    )


def _compute_baselines(
    df: DataFrame, key: str, metrics: list[str], label_col: str
) -> DataFrame:
    """Return a struct per ``key`` with each metric's quartiles and the mode of ``label_col``."""
    quartiles = df.groupBy(key).agg(
        count("*").alias("orders"),
        *(
            percentile_approx(f"log_{name}", _QUARTILES, 100).alias(name)
            for name in metrics
        ),
    )
    modes = (
        df.groupBy(key, lower(label_col).alias("label"))
        .count()
        .groupBy(key)
        .agg(
            argmax_label("count", "label").alias("usual"),
            F.max("count").alias("usual_orders"),
        )
    )
    return quartiles.join(modes, key).select(
        key, struct("orders", "usual", "usual_orders", *metrics)
    )


def _deviation(baseline: Column, metric: str) -> Column:
    """Score the deviation from the median. Null below three orders, too few to detect outliers."""
    q1, median, q3 = (baseline[metric][i] for i in range(3))
    # The interquartile range of a normal distribution is 1.35 standard deviations.
    spread = greatest((q3 - q1) / 1.35, lit(_MIN_SPREAD[metric]))
    z_score = (F.col(f"log_{metric}") - median) / spread
    score = log1p(z_score**2 / _DEGREES_OF_FREEDOM) * (_DEGREES_OF_FREEDOM + 1) / 2
    return when(baseline["orders"] >= 3, score)


def _rarity(baseline: Column, label_col: str) -> Column:
    odds = try_divide(
        baseline["usual_orders"], baseline["orders"] - baseline["usual_orders"]
    )
    return when((lower(label_col) != baseline["usual"]) & (odds > 1), log(odds))
