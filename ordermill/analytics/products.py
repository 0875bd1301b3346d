"""Product rankings, market basket analysis and entity resolution for product ids and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    least,
    monotonically_increasing_id,
    row_number,
    struct,
)

from ordermill.functions.money import to_amount
from ordermill.functions.numbers import share
from ordermill.operators.components import connected_components
from ordermill.operators.joins import lookup
from ordermill.operators.pairs import find_frequent_pairs
from ordermill.operators.summaries import summarize
from ordermill.storage.scratch import materialize


def get_top_products(orders: DataFrame, top: int = 5) -> DataFrame:
    """Return the ``top`` products by revenue per month and category, with their revenue share."""
    keys = ["order_month", "category"]
    rank_window = Window.partitionBy(*keys).orderBy(desc("revenue_cents"), "product_id")
    return (
        summarize(orders, [*keys, "product_id"])
        .withColumn("product_rank", row_number().over(rank_window))
        .filter(col("product_rank") <= top)
        .join(
            orders.groupBy(*keys).agg(F.sum("revenue_cents").alias("group_cents")), keys
        )
        .select(
            *keys,
            "product_rank",
            "product_id",
            "units_ordered",
            to_amount("revenue_cents").alias("revenue"),
            share(col("revenue_cents"), col("group_cents")).alias("revenue_share"),
        )
    )


def find_label_conflicts(orders: DataFrame) -> DataFrame:
    """Find product ids with multiple names or categories, along with their most frequent label."""
    label = struct(
        -col("order_count"), "product_name", "category", "order_count", "revenue_cents"
    )
    return (
        summarize(orders, ["product_id", "product_name", "category"])
        .groupBy("product_id")
        .agg(
            count("*").alias("label_count"),
            count_distinct("product_name").alias("name_count"),
            count_distinct("category").alias("category_count"),
            F.min(label).alias("main"),
            F.sum("order_count").alias("orders"),
            F.sum("revenue_cents").alias("cents"),
        )
        .filter(col("label_count") > 1)
        .select(
            "product_id",
            "label_count",
            "name_count",
            "category_count",
            col("main.product_name").alias("main_name"),
            col("main.category").alias("main_category"),
            (col("orders") - col("main.order_count")).alias("other_orders"),
            to_amount(col("cents") - col("main.revenue_cents")).alias("other_revenue"),
        )
    )


def cluster_product_ids(orders: DataFrame) -> DataFrame:
    """Cluster product ids into connected components, linking ids that share a name.

    Returns:
        One row per ``product_id`` with its cluster's smallest id, id count, name count and revenue.
    """
    labels = materialize(
        orders.groupBy("product_id", "product_name").agg(
            F.sum("revenue_cents").alias("cents")
        )
    )
    # Link each id to the smallest id with the same name (its anchor) to avoid all-pairs edges.
    shared_names = (
        labels.groupBy("product_name")
        .agg(F.min("product_id").alias("anchor"), count("*").alias("ids"))
        .filter(col("ids") > 1)
    )
    anchored_labels = lookup(
        labels, shared_names, ["product_name"], spread_by=["product_id"]
    )
    components = connected_components(
        anchored_labels.select("product_id", "anchor").dropna()
    )

    # Count each name only on its anchor row, so it is counted once per cluster.
    is_anchor = coalesce("anchor", "product_id") == col("product_id")
    products = (
        anchored_labels.groupBy("product_id")
        .agg(count_if(is_anchor).alias("names"), F.sum("cents").alias("cents"))
        .join(components.toDF("product_id", "root"), "product_id", "left")
        .withColumn("group_id", coalesce("root", "product_id"))
    )
    cluster_totals = products.groupBy("group_id").agg(
        count("*").alias("group_products"),
        F.sum("names").alias("group_names"),
        to_amount(F.sum("cents")).alias("group_revenue"),
    )
    return lookup(
        products, cluster_totals, ["group_id"], spread_by=["product_id"]
    ).select("product_id", *cluster_totals.columns)


def find_frequent_product_pairs(orders: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` baskets, with their ``lift``.

    A basket is one customer's non-cancelled orders on a single day.
    """
    basket = struct("customer_id", "order_date")
    basket_items = materialize(
        orders.filter(col("status") != "cancelled")
        .select("customer_id", "order_date", "product_id")
        .distinct()
    )
    # Encode ids as integers for cheaper pair counting, and prune products below minimum support.
    products = materialize(
        basket_items.groupBy("product_id")
        .count()
        .filter(col("count") >= min_baskets)
        .withColumn("item", monotonically_increasing_id())
    )
    encoded = lookup(
        basket_items,
        products,
        ["product_id"],
        ["customer_id", "order_date"],
        how="inner",
    )
    pairs = find_frequent_pairs(
        encoded.select(basket.alias("basket"), "item"), min_baskets
    )
    details = products.select("item", struct("product_id", "count"))
    for key, side in (("item_a", "a"), ("item_b", "b")):
        pairs = lookup(
            pairs, details.toDF(key, side), [key], spread_by=["item_a", "item_b"]
        )

    first = least("a", "b")
    second = greatest("a", "b")
    total_baskets = basket_items.agg(
        count_distinct("customer_id", "order_date")
    ).scalar()
    lift_denominator = first["count"].cast("double") * second["count"]
    return pairs.select(
        first["product_id"].alias("product_a"),
        second["product_id"].alias("product_b"),
        "pair_baskets",
        first["count"].alias("baskets_a"),
        second["count"].alias("baskets_b"),
        (col("pair_baskets").cast("double") * total_baskets / lift_denominator).alias(
            "lift"
        ),
    )
