"""Revenue, customer and product analytics over the history of accepted orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.analytics import customers, entry_errors, products, revenue
from ordermill.model import REVENUE_STATUSES
from ordermill.sources.warehouse import Warehouse

# Cutoff date of the order history.
AS_OF_DATE = date(2024, 12, 31)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report measures by month, category and country, with all subtotals."""
    orders = Warehouse(spark, data_dir).history()
    return revenue.revenue_cube(orders, ["order_month", "category", "country"])


def category_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month, year-over-year and year-to-date revenue metrics per category."""
    return revenue.compute_revenue_growth(
        Warehouse(spark, data_dir).history(), by="category"
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each category's monthly revenue change to volume, price, new and lost products."""
    sales = (
        Warehouse(spark, data_dir)
        .history()
        .filter(col("status").isin(*REVENUE_STATUSES))
    )
    return revenue.build_revenue_bridge(sales, by="category")


def rolling_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per country, with rolling revenue and active customer counts."""
    return revenue.compute_rolling_revenue(
        Warehouse(spark, data_dir).history(), by="country"
    )


def pending_order_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the revenue still pending on ``AS_OF_DATE`` by category and order age."""
    return revenue.compute_pending_aging(
        Warehouse(spark, data_dir).history(), AS_OF_DATE
    )


def customer_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by revenue and assign ABC classes by cumulative revenue share."""
    return customers.classify_customers_abc(Warehouse(spark, data_dir).history())


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for customer cohorts defined by first order month."""
    return customers.build_monthly_cohorts(Warehouse(spark, data_dir).history())


def customer_order_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order intervals per customer and flag customers overdue on ``AS_OF_DATE``."""
    return customers.compute_order_intervals(
        Warehouse(spark, data_dir).history(), AS_OF_DATE
    )


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each month and category."""
    return products.get_top_products(Warehouse(spark, data_dir).history(), top=5)


def product_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest one label for each product id whose conflicting labels would split the summary."""
    return products.find_label_conflicts(Warehouse(spark, data_dir).history())


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products split by renames or id changes, and return their revenue."""
    return products.cluster_product_ids(Warehouse(spark, data_dir).history())


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs ordered together at least three times, with their lift."""
    return products.find_frequent_product_pairs(
        Warehouse(spark, data_dir).history(), min_baskets=3
    )


def probable_double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable duplicate orders entered under different ids."""
    return entry_errors.find_probable_duplicate_orders(
        Warehouse(spark, data_dir).history()
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders priced far from the product's median, e.g. due to a misplaced decimal point."""
    return entry_errors.find_price_outliers(Warehouse(spark, data_dir).history())
