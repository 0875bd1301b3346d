"""Tests for the fourteen validation rules, duplicate policies and required columns."""

import random
from datetime import datetime
from decimal import Decimal

import pytest

from ordermill import DuplicatePolicy, RowLayout, RunSettings, SchemaError
from ordermill.operators.validate import (
    accept_orders,
    accepted_rows,
    get_first_seen_keys,
    rejected_rows,
    validate_orders,
)
from tests.building import VALID_ORDER, collect_by_position, raw_orders, collect_sorted

FIRST_VALID_SETTINGS = RunSettings(duplicate_policy=DuplicatePolicy.FIRST_VALID)


def assert_rejection_reasons(spark, cases, *validation_args, **column_types):
    """Validate the cases, each a pair of overrides to a valid order and expected rejection reasons."""
    raw = raw_orders(
        spark, *(overrides for overrides, _ in cases), **column_types
    ).repartition(5)
    validated = validate_orders(raw, *validation_args)
    assert collect_by_position(validated, "rejection_reasons") == [
        reasons for _, reasons in cases
    ]


def test_each_field_rule_reports_its_rejection_reason(spark):
    assert_rejection_reasons(
        spark,
        [
            ({"status": " SHIPPED ", "quantity": "2.0", "unit_price": "0"}, ""),
            ({"order_id": "  "}, "missing_order_id"),
            ({"order_date": "2025-02-30"}, "invalid_order_date"),
            ({"customer_id": None}, "missing_customer_id"),
            ({"product_id": ""}, "missing_product_id"),
            ({"product_name": "\t\xa0"}, "missing_product_name"),
            ({"category": None}, "missing_category"),
            ({"country": None}, "missing_country"),
            ({"quantity": "1.000000000000000001"}, "invalid_quantity_type"),
            ({"quantity": None}, "invalid_quantity_type"),
            ({"quantity": "0"}, "non_positive_quantity"),
            ({"quantity": "-2.5"}, "invalid_quantity_type;non_positive_quantity"),
            ({"unit_price": "-inf"}, "invalid_unit_price_type"),
            ({"unit_price": "-0.001"}, "negative_unit_price"),
            ({"status": "lost"}, "unsupported_status"),
            (
                dict.fromkeys(VALID_ORDER),
                "missing_order_id;invalid_order_date;missing_customer_id;missing_product_id;"
                "missing_product_name;missing_category;missing_country;invalid_quantity_type;"
                "invalid_unit_price_type;unsupported_status",
            ),
        ],
    )


def test_deduplication_compares_raw_rows_and_trimmed_ids(spark):
    assert_rejection_reasons(
        spark,
        [
            ({"order_id": "X"}, ""),
            ({"order_id": "X"}, "duplicate_row;duplicate_order_id"),
            ({"order_id": " X"}, "duplicate_order_id"),
            ({"order_id": "X", "a.note": "gift"}, "duplicate_order_id"),
            ({"order_id": "x"}, ""),
            ({"order_id": None}, "missing_order_id"),
            ({"order_id": None}, "duplicate_row;missing_order_id"),
            ({"order_id": "Y", "quantity": "0"}, "non_positive_quantity"),
            ({"order_id": "Y"}, "duplicate_order_id"),
        ],
    )


def test_first_valid_policy_ignores_invalid_rows_when_deduplicating_ids(spark):
    cases = [
        ({"order_id": "Y", "quantity": "0"}, "non_positive_quantity"),
        ({"order_id": "Y"}, ""),
        ({"order_id": "Y"}, "duplicate_row"),
        ({"order_id": "Y", "quantity": "5"}, "duplicate_order_id"),
        ({"order_id": "Y", "country": None}, "missing_country"),
    ]
    assert_rejection_reasons(spark, cases, FIRST_VALID_SETTINGS)


def test_validates_typed_columns(spark):
    noon = datetime(2025, 3, 14, 12)
    typed_defaults = {
        "order_date": noon,
        "quantity": 2,
        "unit_price": 0.0,
        "order_id": "X",
    }
    cases = [
        ({"country": "NA"}, ""),
        ({"country": "NA", "unit_price": -0.0}, "duplicate_row;duplicate_order_id"),
        (
            {"country": "NA", "order_date": noon.replace(microsecond=1)},
            "duplicate_order_id",
        ),
        (
            {"order_id": None, "unit_price": None},
            "missing_order_id;invalid_unit_price_type",
        ),
        (
            {"order_id": None, "unit_price": float("nan")},
            "duplicate_row;missing_order_id;invalid_unit_price_type",
        ),
        ({"order_id": "Y", "unit_price": float("-inf")}, "invalid_unit_price_type"),
        ({"order_id": "Z", "order_date": datetime(1600, 1, 1)}, ""),
    ]
    cases = [(typed_defaults | overrides, reasons) for overrides, reasons in cases]
    assert_rejection_reasons(
        spark, cases, order_date="timestamp_ntz", quantity="long", unit_price="double"
    )


def test_supported_statuses_setting_is_not_normalized(spark):
    cases = [
        ({"status": "Returned"}, ""),
        ({"status": "Shipped"}, "unsupported_status"),
    ]
    assert_rejection_reasons(
        spark, cases, RunSettings(supported_statuses=["returned", "Shipped"])
    )
    assert_rejection_reasons(
        spark, [({}, "unsupported_status")], RunSettings(supported_statuses=())
    )


def test_deduplication_is_scoped_to_each_run(spark):
    cases = [
        ({"order_id": "X", "delivery_id": 1}, ""),
        ({"order_id": "X", "delivery_id": 2}, ""),
        ({"order_id": "X", "delivery_id": 2}, "duplicate_row;duplicate_order_id"),
    ]
    assert_rejection_reasons(
        spark, cases, RunSettings(), RowLayout(run_keys=("delivery_id",))
    )


def test_rejected_rows_keep_normalized_unrounded_values_and_extra_columns(spark):
    raw = raw_orders(spark, {"quantity": " -1.5", "status": "LOST", "note": " as is "})
    rejected = rejected_rows(validate_orders(raw))
    assert rejected.columns == [*raw.columns, "rejection_reasons"]
    assert collect_sorted(rejected, "quantity", "status", "note") == [
        (Decimal("-1.5"), "lost", " as is ")
    ]


@pytest.mark.parametrize(
    "settings", [RunSettings(), FIRST_VALID_SETTINGS], ids=list(DuplicatePolicy)
)
def test_fast_path_and_incremental_validation_match_full_validation(spark, settings):
    rng = random.Random(3)
    order_ids = [None, "hot", "hot", "hot", *map(str, range(25))]
    row_overrides = [
        {"order_id": rng.choice(order_ids), "quantity": rng.choice("012")}
        for _ in range(150)
    ]
    raw = raw_orders(spark, *row_overrides).repartition(4)
    validated = validate_orders(raw, settings)
    assert collect_sorted(accept_orders(raw, settings)) == collect_sorted(
        accepted_rows(validated)
    )

    first_batch = validate_orders(raw.filter("row_pos <= 40"), settings)
    second_batch = validate_orders(
        raw.filter("row_pos > 40"),
        settings,
        seen=get_first_seen_keys(first_batch, settings),
    )
    assert collect_sorted(first_batch.union(second_batch)) == collect_sorted(validated)


def test_all_schema_errors_are_reported_together(spark):
    raw = raw_orders(spark, {}).withColumnRenamed("country", "Country").drop("category")
    with pytest.raises(SchemaError) as exc_info:
        validate_orders(raw.select("*", "status"))
    expected = "missing required columns: category, country; duplicate columns: status"
    assert str(exc_info.value) == expected


@pytest.mark.parametrize(
    "setting",
    [
        {"duplicate_policy": "last"},
        {"max_rejection_rate": 20},
        {"revenue_statuses": "shipped"},
    ],
)
def test_invalid_settings_raise_value_error(setting):
    with pytest.raises(ValueError):
        RunSettings(**setting)
