"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    collect_list,
    count,
    datediff,
    lit,
    log1p,
    sort_array,
    struct,
)

from ordermill.functions.money import to_amount
from ordermill.storage.scratch import materialize

_FEATURE_COLUMNS = ("order_count", "revenue", "days_since_last")


def segment_customers(
    orders: DataFrame, as_of: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster the customers with orders up to ``as_of`` using k-means.

    The features are ``order_count``, ``revenue`` and ``days_since_last``, log-transformed and
    standardised. ``segment`` numbers the clusters from 1 by ascending mean revenue.
    """
    customers = materialize(
        orders.filter(col("order_date") <= as_of)
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            to_amount(F.sum("revenue_cents")).alias("revenue"),
            datediff(lit(as_of), F.max("order_date")).alias("days_since_last"),
        )
    )
    if customers.select(*_FEATURE_COLUMNS).distinct().limit(2).count() < 2:
        return customers.withColumn("segment", lit(1))

    log_features = customers.withColumn(
        "logs", array_to_vector(array(*map(log1p, _FEATURE_COLUMNS)))
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled = scaler.fit(log_features).transform(log_features)
    clustered = (
        KMeans(k=num_segments, seed=seed, maxIter=200, tol=2e-3)
        .fit(scaled)
        .transform(scaled)
    )
    clusters_by_revenue = (
        clustered.groupBy("prediction")
        .agg(avg("revenue").alias("mean"))
        .agg(sort_array(collect_list(struct("mean", "prediction")))["prediction"])
    )
    segment = array_position(clusters_by_revenue.scalar(), col("prediction")).cast(
        "int"
    )
    return clustered.select("customer_id", *_FEATURE_COLUMNS, segment.alias("segment"))
