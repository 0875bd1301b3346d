"""Tests that the revenue cube's shuffle partition count scales with input size."""

import re

from pyspark.sql.functions import col

from ordermill.analytics.revenue import revenue_cube
from tests.building import priced_orders
from tests.shuffles import get_formatted_plan


def test_partition_count_scales_linearly_with_order_count(spark):
    def get_partition_count(order_count):
        customers_df = spark.range(order_count).select(
            col("id").cast("string").alias("customer_id")
        )
        orders_df = customers_df.crossJoin(priced_orders(spark, {}).drop("customer_id"))
        plan = get_formatted_plan(
            revenue_cube(orders_df, ["order_month", "category", "country"])
        )
        return int(re.search(r"hashpartitioning\(customer_id#\d+, (\d+)\)", plan)[1])

    assert get_partition_count(100_000_000) == 10 * get_partition_count(10_000_000)
