"""Individual report metrics and quality gate results for the feed, computed without a full run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit, struct, to_json

from ordermill.operators import reconcile, report
from ordermill.operators.gates import passes_gates
from ordermill.operators.sequences import RunningSum, SlicedWindow
from ordermill.operators.summaries import SUMMARIES, summarize, with_amounts
from ordermill.plans.report_run import prepare_run
from ordermill.sources.warehouse import Warehouse


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, accepted and rejected row counts."""
    return Warehouse(spark, data_dir).judged_feed().agg(*report.row_counts())


def quality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the acceptance and rejection rates, rounded to four decimal places."""
    rates = report.quality_rates()
    return validation_counts(spark, data_dir).withColumns(rates).select(*rates)


def strict_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the feed would pass the quality gate in strict mode."""
    passed = passes_gates(strict=True, max_rate=None)
    return validation_counts(spark, data_dir).select(
        "rejected_records", passed.alias("passed")
    )


def max_rejection_rate_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the rejection rate under the default statuses against each profile's threshold."""
    counts = validation_counts(spark, data_dir).select(
        struct("total_orders", "rejected_records")
    )
    profiles = Warehouse(spark, data_dir).table("run_profiles")
    return (
        profiles.withColumn("counts", counts.scalar())
        .select("profile_id", "max_rejection_rate", "counts.*")
        .withColumn(
            "passed", passes_gates(strict=False, max_rate=col("max_rejection_rate"))
        )
    )


def revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total gross and recognised revenue."""
    return _compute_revenue_metrics(spark, data_dir).select(
        "gross_revenue", "total_sales_revenue"
    )


def recognized_revenue_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of recognised to gross revenue, rounded to four decimal places."""
    return _compute_revenue_metrics(spark, data_dir).select("recognized_revenue_rate")


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average revenue per revenue-generating order."""
    return _compute_revenue_metrics(spark, data_dir).select("average_order_value")


def unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of customers with an accepted order."""
    orders = Warehouse(spark, data_dir).feed_orders()
    return orders.agg(count_distinct("customer_id").alias("unique_customers"))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order, unit and cent totals that every summary must reconcile with."""
    return reconcile.control_totals(Warehouse(spark, data_dir).feed_orders())


def monthly_revenue_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recognised revenue by month as the JSON object used in the report."""
    revenue = _summary(spark, data_dir, "month").agg(report.monthly_revenue())
    return revenue.select(as_json("monthly_revenue"))


def best_selling_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name of the product with the most units ordered, regardless of order status."""
    return _get_top_performer(spark, data_dir, "best_selling_product")


def highest_revenue_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name of the product with the highest recognised revenue."""
    return _get_top_performer(spark, data_dir, "highest_revenue_product")


def highest_revenue_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id of the customer with the highest recognised revenue."""
    return _get_top_performer(spark, data_dir, "highest_revenue_customer")


def leading_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling product per category, ranked the same way as the overall metric."""
    best_seller = report.argmax_label("units_ordered", "product_name").alias(
        "best_selling_product"
    )
    return _summary(spark, data_dir, "product").groupBy("category").agg(best_seller)


def summarize_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and revenue by month and status."""
    orders = Warehouse(spark, data_dir).feed_orders()
    return with_amounts(summarize(orders, ["order_month", "status"]))


def sort_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical product summary with row numbers in report sort order."""
    return _rank_history_summary(spark, data_dir, "product")


def sort_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical monthly summary with row numbers in report sort order."""
    return _rank_history_summary(spark, data_dir, "month")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all report metrics without publishing, serializing the breakdowns to JSON."""
    run = prepare_run(Warehouse(spark, data_dir).feed_fields())
    metrics = report.compute_run_metrics(run.verdicts.rows, run.summaries)
    return metrics.select(*report.HEADLINE_METRICS, *map(as_json, report.BREAKDOWNS))


def as_json(column_name: str) -> Column:
    """Serialize a map column of the report to a JSON string."""
    return to_json(column_name).alias(column_name)


def _compute_revenue_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = Warehouse(spark, data_dir).feed_orders()
    return orders.agg(*report.revenue_sums()).withColumns(report.revenue_metrics())


def _summary(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return summarize(Warehouse(spark, data_dir).feed_orders(), SUMMARIES[name].keys)


def _get_top_performer(
    spark: SparkSession, data_dir: str, metric_name: str
) -> DataFrame:
    summary_name, measure, label = report.TOP_PERFORMERS[metric_name]
    top_performer = report.argmax_label(measure, label).alias(metric_name)
    return _summary(spark, data_dir, summary_name).agg(top_performer)


def _rank_history_summary(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    summary = summarize(Warehouse(spark, data_dir).history(), SUMMARIES[name].keys)
    window = SlicedWindow.of(summary, [], *SUMMARIES[name].sort_order())
    ranked_df = with_amounts(window.scan(sort_pos=RunningSum(lit(1))).rows)
    return ranked_df.select(*with_amounts(summary).columns, "sort_pos")
