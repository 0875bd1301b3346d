"""Revenue metrics over time, computed from priced orders.

Orders are always aggregated before window functions are applied, so each window partition holds
at most one row per calendar day or month.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    count,
    date_from_unix_date,
    datediff,
    explode,
    getbit,
    lead,
    least,
    lit,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from ordermill.functions.dates import month_index, format_month
from ordermill.functions.money import average_amount, to_amount
from ordermill.functions.numbers import divide_half_even, share, total
from ordermill.operators.report import REVENUE_SUMS, revenue_sums
from ordermill.storage.scratch import materialize

_CUBE_ROWS_PER_TASK = 500_000


def revenue_cube(orders: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the report measures for every subset of ``dimensions``; rolled-up ones are null.

    Orders are pre-aggregated per customer at the finest grain. Each customer then has at most one
    row per cell, so its coarser grouping sets can be computed in one task without a shuffle.
    Spark would size those tasks by their input, before it is exploded into grouping sets, so the
    partition count is derived from the order count instead.
    """
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("order_count", "units_ordered", *REVENUE_SUMS)
    ]
    base_cells = orders.groupBy("customer_id", *dimensions).agg(
        count("*").alias("order_count"),
        F.sum("quantity").alias("units_ordered"),
        *revenue_sums(),
    )
    grouping_masks = lit(list(range(2 ** len(dimensions))))
    masked_dimensions = {
        name: when(getbit("level", lit(bit)) == 1, col(name))
        for bit, name in enumerate(dimensions)
    }
    num_partitions = ceil(orders.count() * 2 ** len(dimensions) / _CUBE_ROWS_PER_TASK)
    parallelism = orders.sparkSession.sparkContext.defaultParallelism
    return (
        base_cells.repartition(max(num_partitions, parallelism), "customer_id")
        .withColumn("level", explode(grouping_masks))
        .withColumns(masked_dimensions)
        .groupBy("customer_id", "level", *dimensions)
        .agg(*sum_exprs)
        .groupBy("level", *dimensions)
        .agg(count("customer_id").alias("unique_customers"), *sum_exprs)
        .select(
            *dimensions,
            "order_count",
            "units_ordered",
            to_amount("gross_revenue_cents").alias("gross_revenue"),
            to_amount("revenue_cents").alias("revenue"),
            "unique_customers",
            average_amount(col("revenue_cents"), col("earning_orders")).alias(
                "average_order_value"
            ),
        )
    )


def build_revenue_bridge(orders: DataFrame, by: str) -> DataFrame:
    """Decompose the month-over-month revenue change per ``by``, where both months have orders.

    Products sold in only one of the two months count as gained or lost. For the others, the volume
    effect is the change in units at the previous average price; the price effect is the remainder.

    Args:
        orders: Priced orders with a revenue-earning status.
    """
    sales = materialize(
        orders.groupBy(
            by, "product_id", trunc("order_date", "month").alias("month")
        ).agg(F.sum("quantity").alias("units"), F.sum("revenue_cents").alias("cents"))
    )
    previous_sales = sales.withColumn(
        "month", add_months("month", 1)
    ).withColumnsRenamed({"units": "old_units", "cents": "old_cents"})
    months = sales.select("month").distinct()
    units, cents, old_units, old_cents = map(
        col, ("units", "cents", "old_units", "old_cents")
    )
    abs_effect = divide_half_even(
        old_cents.cast("decimal(19,0)") * F.abs(units - old_units), old_units
    )
    volume_effect = when(units < old_units, -abs_effect).when(
        units >= old_units, abs_effect
    )
    components = {
        "previous_revenue": old_cents,
        "gained_revenue": when(old_cents.isNull(), cents),
        "lost_revenue": when(cents.isNull(), old_cents),
        "volume_effect": volume_effect,
        "price_effect": cents - old_cents - volume_effect,
        "revenue": cents,
    }
    return (
        sales.join(previous_sales, [by, "product_id", "month"], "full")
        .groupBy("month", by)
        .agg(*(to_amount(total(expr)).alias(name) for name, expr in components.items()))
        .join(months.intersect(months.select(add_months("month", 1))), "month")
        .select(format_month("month").alias("order_month"), by, *components)
    )


def compute_revenue_growth(orders: DataFrame, by: str) -> DataFrame:
    """Compute monthly revenue per ``by``, with MoM and YoY growth and year-to-date revenue.

    Comparisons use calendar months: a month without orders counts as 0 and is not skipped.
    """
    monthly = orders.groupBy(
        by,
        "order_month",
        year("order_date").alias("year"),
        month_index("order_date").alias("month"),
    ).agg(F.sum("revenue_cents").alias("cents"))
    window = Window.partitionBy(by).orderBy("month")
    lagged = {
        period: zeroifnull(F.sum("cents").over(window.rangeBetween(-months, -months)))
        for period, months in (("month", 1), ("year", 12))
    }
    year_to_date = F.sum("cents").over(Window.partitionBy(by, "year").orderBy("month"))
    return monthly.select(
        by,
        "order_month",
        to_amount("cents").alias("revenue"),
        *(
            to_amount(prev).alias(f"previous_{period}_revenue")
            for period, prev in lagged.items()
        ),
        *(
            try_divide(col("cents") - prev, prev).alias(f"{period}_growth")
            for period, prev in lagged.items()
        ),
        to_amount(year_to_date).alias("year_to_date_revenue"),
    )


def compute_rolling_revenue(orders: DataFrame, by: str) -> DataFrame:
    """Compute daily, rolling 7-day and 28-day revenue, and 28-day active customers per ``by``.

    Distinct customers are counted exactly without collecting their ids in a window. Each customer
    emits +1 on an order date and -1 on the next order date or 28 days later, whichever is earlier.
    A customer's intervals never overlap, so the running sum is the active customer count.
    """
    activity = orders.groupBy(
        by, "customer_id", unix_date("order_date").alias("day")
    ).agg(count("*").alias("order_count"), F.sum("revenue_cents").alias("cents"))
    next_order_day = lead("day").over(
        Window.partitionBy(by, "customer_id").orderBy("day")
    )
    events = activity.withColumn(
        "until", least(next_order_day, col("day") + 28)
    ).selectExpr(
        by,
        "stack(2, day, 1, order_count, cents, until, -1, 0L, 0L) AS (day, step, orders, cents)",
    )
    daily = events.groupBy(by, "day").agg(
        *(F.sum(name).alias(name) for name in ("step", "orders", "cents"))
    )
    window = Window.partitionBy(by).orderBy("day")
    rolling = {
        days: F.sum("cents").over(window.rangeBetween(1 - days, 0)) for days in (7, 28)
    }
    return daily.select(
        by,
        date_from_unix_date("day").alias("order_date"),
        col("orders").alias("order_count"),
        to_amount("cents").alias("revenue"),
        *(
            to_amount(cents).alias(f"revenue_{days}d")
            for days, cents in rolling.items()
        ),
        F.sum("step").over(window).alias("customers_28d"),
    ).filter(col("order_count") > 0)


def compute_pending_aging(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute pending gross revenue per category and aging bucket, in days before ``as_of``."""
    age_days = datediff(lit(as_of), "order_date")
    age_band = (
        when(age_days < 0, "future")
        .when(age_days <= 30, "0-30")
        .when(age_days <= 90, "31-90")
        .when(age_days <= 365, "91-365")
        .otherwise("366+")
    )
    category_total = F.sum("cents").over(Window.partitionBy("category"))
    return (
        orders.filter(col("status") == "pending")
        .groupBy("category", age_band.alias("age_band"))
        .agg(
            count("*").alias("order_count"),
            F.sum("gross_revenue_cents").alias("cents"),
            F.min("order_date").alias("oldest_order_date"),
        )
        .select(
            "category",
            "age_band",
            "order_count",
            to_amount("cents").alias("pending_gross"),
            "oldest_order_date",
            share(col("cents"), category_total).alias("pending_share"),
        )
    )


def compute_late_order_restatement(
    orders: DataFrame, deliveries: DataFrame, late_after_days: int = 30
) -> DataFrame:
    """Break down each order month's revenue by the month received, with a running total.

    Orders from unregistered deliveries are accumulated last, under a null ``received_month``.
    """
    daily = orders.groupBy("delivery_id", "order_date").agg(
        count("*").alias("orders"), F.sum("revenue_cents").alias("cents")
    )
    is_late = datediff("received_at", "order_date") > late_after_days
    window = Window.partitionBy("order_month").orderBy(asc_nulls_last("received_month"))
    return (
        daily.join(deliveries, "delivery_id", "left")
        .groupBy(
            format_month("order_date").alias("order_month"),
            format_month("received_at").alias("received_month"),
        )
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum(when(is_late, col("orders")).otherwise(0)).alias("late_orders"),
            F.sum("cents").alias("cents"),
        )
        .withColumn("revenue", to_amount("cents"))
        .withColumn("revenue_to_date", to_amount(F.sum("cents").over(window)))
        .drop("cents")
    )


def compare_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare monthly order counts and revenue of two table versions; missing months are 0."""
    summaries = [
        orders.groupBy("order_month").agg(
            count("*").alias(f"orders_{version}"),
            to_amount(F.sum("revenue_cents")).alias(f"revenue_{version}"),
        )
        for version, orders in (("before", before), ("after", after))
    ]
    return (
        summaries[0]
        .join(summaries[1], "order_month", "full")
        .select(
            "order_month",
            "orders_before",
            "orders_after",
            "revenue_before",
            "revenue_after",
        )
        .fillna(0)
    )
