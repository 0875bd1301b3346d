"""Run profiles: status sets configured in a table instead of in the run settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    lit,
)

from ordermill.functions.numbers import total
from ordermill.model import (
    DEFAULT_LAYOUT,
    REVENUE_STATUSES,
    SUPPORTED_STATUSES,
    RowLayout,
    RunSettings,
)
from ordermill.operators.pricing import gross_cents, recognize_revenue
from ordermill.operators.report import revenue_metrics
from ordermill.operators.validate import accept_orders

# Maps each array column of a profile to the default used when it is null.
STATUS_SETS = {
    "supported_statuses": SUPPORTED_STATUSES,
    "revenue_statuses": REVENUE_STATUSES,
}


def with_default_statuses(profiles: DataFrame) -> DataFrame:
    """Fill in the default for each null status set. An empty set stays empty."""
    return profiles.withColumns(
        {
            name: coalesce(name, lit(list(default)))
            for name, default in STATUS_SETS.items()
        }
    )


def totals_by_profile(
    raw_df: DataFrame, profiles: DataFrame, layout: RowLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Compute order counts and revenue for a run over ``raw_df`` under each profile's status sets.

    Only the status rule depends on the profile, so rows are validated once against the union of all
    profiles' statuses and aggregated by status. Each profile is then joined to that small result.
    """
    profiles = with_default_statuses(profiles)
    profile_statuses = profiles.select(
        "profile_id",
        "revenue_statuses",
        explode_outer(array_distinct("supported_statuses")).alias("status"),
    )
    all_statuses = profile_statuses.agg(collect_set("status")).scalar()
    permissive_settings = RunSettings(supported_statuses=col("in_any_profile"))
    status_totals = (
        accept_orders(
            raw_df.withColumn("in_any_profile", all_statuses),
            permissive_settings,
            layout,
        )
        .select("status", gross_cents().alias("gross"))
        .groupBy("status")
        .agg(
            count("*").alias("orders"),
            F.sum("gross").alias("gross"),
            count_if(col("gross") > 0).alias("paid_orders"),
        )
    )
    revenue_statuses = col("revenue_statuses")
    row_count = raw_df.agg(count("*")).scalar()
    return (
        profile_statuses.join(status_totals, "status", "left")
        .groupBy("profile_id")
        .agg(
            total("orders").alias("valid_orders"),
            total("gross").alias("gross_revenue_cents"),
            total(recognize_revenue(col("gross"), revenue_statuses)).alias(
                "revenue_cents"
            ),
            total(recognize_revenue(col("paid_orders"), revenue_statuses)).alias(
                "earning_orders"
            ),
        )
        .select(
            "profile_id",
            "valid_orders",
            (row_count - col("valid_orders")).alias("rejected_records"),
            *(metric.alias(name) for name, metric in revenue_metrics().items()),
        )
    )
