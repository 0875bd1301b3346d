"""Summaries of the feed's accepted orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from ordermill.analytics import revenue
from ordermill.operators.profiles import totals_by_profile
from ordermill.operators.reconcile import (
    compare_totals,
    control_totals,
    require_totals_match,
)
from ordermill.operators.report import get_top_performers
from ordermill.operators.summaries import (
    SUMMARIES,
    build_summaries,
    format_for_export,
    summarize,
    with_amounts,
)
from ordermill.queries.exporting import through_sorted_csv
from ordermill.sources.warehouse import FEED_LAYOUT, Warehouse
from ordermill.storage.scratch import materialize


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export orders, units and revenue by customer, top customers first."""
    return _exported_summary(spark, data_dir, "customer")


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export orders, units and revenue by product ID, name and category, top products first."""
    return _exported_summary(spark, data_dir, "product")


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export orders, units and revenue by category, top categories first."""
    return _exported_summary(spark, data_dir, "category")


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export orders, units and revenue by month, in chronological order."""
    return _exported_summary(spark, data_dir, "month")


def country_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and revenue by country and sales channel."""
    orders_df = Warehouse(spark, data_dir).feed_orders()
    return with_amounts(summarize(orders_df, ["country", "sales_channel"]))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted orders by status (a low-cardinality key), ranked most frequent first."""
    orders_df = Warehouse(spark, data_dir).feed_orders()
    counts_df = summarize(orders_df, ["status"]).select("status", "order_count")
    rank = row_number().over(Window.orderBy(desc("order_count"), "status"))
    return counts_df.withColumn("sort_pos", rank.cast("long"))


def revenue_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling product, and the top product and top customer by revenue."""
    return get_top_performers(build_summaries(prepare_summary_input(spark, data_dir)))


def reconcile_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the four summaries with the order control totals and return all 16 comparisons.

    Raises:
        ReconciliationError: If any total does not match.
    """
    orders_df = prepare_summary_input(spark, data_dir)
    comparison_df = materialize(
        compare_totals(control_totals(orders_df), build_summaries(orders_df))
    )
    require_totals_match(comparison_df)
    return comparison_df


def status_profile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's totals using each run profile's status sets."""
    warehouse = Warehouse(spark, data_dir)
    return totals_by_profile(
        warehouse.feed(), warehouse.table("run_profiles"), FEED_LAYOUT
    )


def late_order_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly revenue restatements caused by late-arriving orders."""
    warehouse = Warehouse(spark, data_dir)
    return revenue.compute_late_order_restatement(
        warehouse.feed_orders(), warehouse.table("deliveries")
    )


def prepare_summary_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the feed orders' grouping keys and measures for reuse across summaries."""
    keys = dict.fromkeys(key for summary in SUMMARIES.values() for key in summary.keys)
    orders_df = Warehouse(spark, data_dir).feed_orders()
    return materialize(
        orders_df.select(*keys, "quantity", "gross_revenue_cents", "revenue_cents")
    )


def _exported_summary(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    summary_df = summarize(
        Warehouse(spark, data_dir).feed_orders(), SUMMARIES[name].keys
    )
    return through_sorted_csv(format_for_export(name, summary_df))
