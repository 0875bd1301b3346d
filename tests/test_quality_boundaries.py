"""Boundary tests for the order feed data quality queries, with hand-computed expected results."""

from datetime import date, datetime

import pytest

from ordermill.queries import quality, summaries, validation
from tests.building import at_hour, raw_orders, collect_sorted, table

INVALID_OVERRIDES = {"country": None}


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query, rows, *columns, deliveries=()):
        defaults = {
            "delivery_id": 1,
            "sent_at": None,
            "sales_channel": None,
            "note": None,
        }
        deliveries_schema = "delivery_id long, sender string, received_at timestamp_ntz"
        tables = {
            "order_feed": raw_orders(spark, *(defaults | row for row in rows)),
            "deliveries": table(spark, deliveries_schema, deliveries),
        }
        for name, df in tables.items():
            df.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
        return collect_sorted(query(spark, str(tmp_path)), *columns)

    return run_query


def with_delivery_id(delivery_id, *rows):
    return [row | {"delivery_id": delivery_id} for row in rows]


def test_column_profile_distinguishes_null_tokens_blanks_and_padding(ask):
    rows = [{"country": value} for value in (None, "", "NA", " ", " NA", "NL", "NL")]
    assert ("country", 1, 2, 1, 1, 5, 3) in ask(quality.column_profile, rows)


def test_top_bad_values_keeps_ten_and_breaks_ties_by_value(ask):
    rows = [{"status": status} for status in "kkjihgfedcba"]
    actual = ask(quality.top_bad_values, rows, "value_rank", "raw_value")
    assert actual == list(enumerate("kabcdefghi", 1))


def test_rule_overlap_is_intersection_over_union(ask):
    rows = [
        INVALID_OVERRIDES,
        INVALID_OVERRIDES | {"status": "lost"},
        {"status": "lost"},
        {"status": "lost"},
        {},
    ]
    expected = [("missing_country", "unsupported_status", 1, 2, 3, 0.25)]
    assert ask(quality.rule_cooccurrence, rows) == expected


def test_quarantined_revenue_excludes_duplicates_and_unparseable_amounts(ask):
    row_overrides = [
        {},
        {"status": "pending"},
        {"quantity": "many"},
        {"order_id": "O1"},
    ]
    expected = [("2025-03", "missing_country", 3, 2, 30, 15)]
    assert (
        ask(
            quality.quarantined_revenue,
            [INVALID_OVERRIDES | overrides for overrides in row_overrides],
        )
        == expected
    )


def test_top_rejection_reason_breaks_ties_by_rule_order(ask):
    rows = (
        with_delivery_id(1, {"status": "lost"}, INVALID_OVERRIDES)
        + with_delivery_id(2, {}, {})
        + with_delivery_id(9, {})
    )
    deliveries = [(delivery_id, "shop", at_hour(0)) for delivery_id in (1, 2)]
    assert ask(quality.sender_quality_trend, rows, deliveries=deliveries) == [
        (None, None, 1, 1, 0, 0.0, None),
        ("shop", "2025-03", 2, 4, 2, 0.5, "missing_country"),
    ]


def test_drift_equal_to_threshold_does_not_alert(ask):
    # In floating point, 0.9 - 0.7 is more than 0.2.
    invalid_counts = {1: 7, 2: 9, 3: 7, 4: 10}
    rows = sum(
        (
            with_delivery_id(n, *[INVALID_OVERRIDES] * count, *[{}] * (10 - count))
            for n, count in invalid_counts.items()
        ),
        [],
    )
    deliveries = [
        (n, "shop" if n <= 2 else "kiosk", at_hour(n)) for n in invalid_counts
    ]
    actual = ask(
        quality.quality_drift_alerts,
        rows,
        "delivery_id",
        "alert",
        deliveries=deliveries,
    )
    assert actual == [(1, False), (2, False), (3, False), (4, True)]


def test_drift_baseline_uses_only_previous_ten_deliveries(ask):
    rows = [
        row
        for n in range(12)
        for row in with_delivery_id(n, {} if n else INVALID_OVERRIDES)
    ]
    deliveries = [(n, "shop", at_hour(n)) for n in range(12)]
    columns = ("delivery_id", "baseline_rate")
    actual = ask(quality.quality_drift_alerts, rows, *columns, deliveries=deliveries)
    assert (actual[0], *actual[10:]) == ((0, None), (10, 0.1), (11, 0.0))


def test_duplicates_are_compared_with_first_row_by_normalized_value(ask):
    rows = [
        {},
        {"quantity": "2.0", "status": "Completed"},
        {"quantity": "3", "delivery_id": 2},
    ]
    assert ask(
        quality.duplicate_lineage, [row | {"order_id": "A"} for row in rows]
    ) == [
        (2, "A", 1, 2, True, True, ""),
        (3, "A", 1, 3, True, False, "quantity"),
    ]


def test_delivery_with_exactly_half_duplicates_is_not_a_resend(ask):
    a, b, c, d = ({"order_id": order_id} for order_id in "ABCD")
    rows = (
        with_delivery_id(1, a, b)
        + with_delivery_id(2, a, c)
        + with_delivery_id(3, a, b)
        + with_delivery_id(4, a, b, d)
    )
    assert ask(quality.resent_deliveries, rows) == [
        (3, 1, 2, 2, 2, True),
        (4, 1, 3, 2, 2, False),
    ]


def test_date_format_detection_skips_invalid_dates(ask):
    rows = (
        {"order_date": order_date}
        for order_date in ("13/01/2025", " 02.01.2025", "2025-01-03")
    )
    assert ask(
        validation.delivery_date_formats,
        with_delivery_id(1, *rows) + with_delivery_id(2, {}),
    ) == [
        (1, 1, "dotted", None),
        (2, 1, "dotted", date(2025, 1, 2)),
        (3, 1, "dotted", None),
        (4, 2, "iso", date(2025, 3, 14)),
    ]


def test_order_is_late_after_30_days(ask):
    rows = [{"delivery_id": delivery_id} for delivery_id in (1, 2, 9)]
    deliveries = [
        (1, "shop", datetime(2025, 4, 13, 23, 59)),
        (2, "shop", datetime(2025, 4, 14)),
    ]
    assert ask(summaries.late_order_restatement, rows, deliveries=deliveries) == [
        ("2025-03", None, 1, 0, 15, 45),
        ("2025-03", "2025-04", 2, 1, 30, 30),
    ]
