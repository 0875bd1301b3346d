"""Worklists for fixing the feed: the rows that violate each rule, with their delivery IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.operators.rules import FIELD_RULES, RULE_FIELDS, violates
from ordermill.operators.validate import check_fields
from ordermill.sources.warehouse import Warehouse


def get_rule_violations(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    """Return the feed rows that violate ``rule``, with the ``raw_value`` of the checked field."""
    warehouse = Warehouse(spark, data_dir)
    if rule in FIELD_RULES:
        checked_df = check_fields(warehouse.feed_with_raw_values())
    else:
        checked_df = warehouse.judged_feed_with_raw_values()
    raw_value = col(f"raw_{RULE_FIELDS[rule] or 'order_id'}").alias("raw_value")
    return checked_df.filter(violates(rule)).select(
        "row_pos", "delivery_id", "order_id", raw_value
    )


def rule_duplicate_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that are exact duplicates of an earlier row."""
    return get_rule_violations(spark, data_dir, "duplicate_row")


def rule_missing_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows without an order ID."""
    return get_rule_violations(spark, data_dir, "missing_order_id")


def rule_duplicate_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that duplicate an earlier row's order ID, even if that row is invalid."""
    return get_rule_violations(spark, data_dir, "duplicate_order_id")


def rule_invalid_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose order date is missing or unparseable."""
    return get_rule_violations(spark, data_dir, "invalid_order_date")


def rule_missing_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows without a customer ID."""
    return get_rule_violations(spark, data_dir, "missing_customer_id")


def rule_missing_product_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows without a product ID."""
    return get_rule_violations(spark, data_dir, "missing_product_id")


def rule_missing_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows without a product name."""
    return get_rule_violations(spark, data_dir, "missing_product_name")


def rule_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows without a category."""
    return get_rule_violations(spark, data_dir, "missing_category")


def rule_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows without a country."""
    return get_rule_violations(spark, data_dir, "missing_country")


def rule_invalid_quantity_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose quantity is missing, unparseable or fractional."""
    return get_rule_violations(spark, data_dir, "invalid_quantity_type")


def rule_non_positive_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose quantity is zero or negative."""
    return get_rule_violations(spark, data_dir, "non_positive_quantity")


def rule_invalid_unit_price_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose unit price is missing or unparseable."""
    return get_rule_violations(spark, data_dir, "invalid_unit_price_type")


def rule_negative_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose unit price is negative, with no rounding tolerance."""
    return get_rule_violations(spark, data_dir, "negative_unit_price")


def rule_unsupported_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose status is missing or unsupported."""
    return get_rule_violations(spark, data_dir, "unsupported_status")
