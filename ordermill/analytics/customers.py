"""Customer revenue, retention and order frequency metrics, computed from priced orders.

Orders can be heavily skewed towards one customer, so they are aggregated to one row per day or
month before any window is partitioned by customer.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    expr,
    lag,
    lit,
    when,
)

from ordermill.functions.dates import month_index
from ordermill.functions.money import to_amount
from ordermill.functions.numbers import share
from ordermill.operators.sequences import RunningSum, SlicedWindow


def classify_customers_abc(
    orders: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank customers by revenue and assign ABC classes by the preceding cumulative share."""
    customers = orders.groupBy("customer_id").agg(F.sum("revenue_cents").alias("cents"))
    rank_window = SlicedWindow.of(customers, [], desc("cents"), desc("customer_id"))
    ranked = rank_window.scan(
        sort_pos=RunningSum(lit(1)), so_far=RunningSum(col("cents"))
    )
    total_cents = col("overall").cast("decimal(20,0)")
    scaled_preceding_cents = (col("so_far") - col("cents")).cast("decimal(20,0)") * 100
    revenue_class = (
        when(scaled_preceding_cents < total_cents * a_percent, "A")
        .when(scaled_preceding_cents < total_cents * b_percent, "B")
        .otherwise("C")
    )
    return ranked.rows.withColumn(
        "overall", rank_window.rows.agg(F.sum("cents")).scalar()
    ).select(
        "customer_id",
        to_amount("cents").alias("revenue"),
        "sort_pos",
        to_amount("so_far").alias("cumulative_revenue"),
        share(col("so_far"), col("overall")).alias("cumulative_share"),
        revenue_class.alias("revenue_class"),
    )


def build_monthly_cohorts(orders: DataFrame) -> DataFrame:
    """Compute monthly retention, orders and revenue for cohorts defined by first order month."""
    customer_months = orders.groupBy(
        "customer_id", "order_month", month_index("order_date").alias("month")
    ).agg(count("*").alias("orders"), F.sum("revenue_cents").alias("cents"))
    customer_window = Window.partitionBy("customer_id")
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        customer_months.withColumn(
            "cohort_month", F.min("order_month").over(customer_window)
        )
        .withColumn("months_since", col("month") - F.min("month").over(customer_window))
        .groupBy("cohort_month", "months_since")
        .agg(
            count("*").alias("active_customers"),
            F.sum("orders").alias("order_count"),
            to_amount(F.sum("cents")).alias("revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (col("active_customers") / cohort_size).alias("retention"),
            "order_count",
            "revenue",
        )
    )


def compute_order_intervals(orders: DataFrame, as_of: date) -> DataFrame:
    """Summarize each customer's order date gaps up to ``as_of``, excluding cancelled orders.

    A customer is ``overdue`` when the time since their last order exceeds their longest gap.
    """
    order_dates = (
        orders.filter((col("order_date") <= as_of) & (col("status") != "cancelled"))
        .select("customer_id", "order_date")
        .distinct()
    )
    prev_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    is_overdue = col("days_since_last") > col("longest_gap_days")
    return (
        order_dates.withColumn("gap", datediff("order_date", prev_date))
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_days"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            datediff(lit(as_of), F.max("order_date")).alias("days_since_last"),
            expr(
                "int(percentile_disc(0.5) WITHIN GROUP (ORDER BY gap)) AS median_gap_days"
            ),
            F.max("gap").alias("longest_gap_days"),
        )
        .withColumn("overdue", coalesce(is_overdue, lit(False)))
    )
