"""Tests that only minority-format exports are shuffled when date formats are too many to broadcast."""

from datetime import date

import pytest

from ordermill.operators.date_detection import with_detected_dates
from ordermill.operators.joins import BROADCAST_LIMIT_SETTING
from ordermill.sources.warehouse import FEED_LAYOUT
from ordermill.storage.scratch import materialize
from tests.building import collect_sorted, table
from tests.shuffles import rows_shuffled

DAY = date(2025, 3, 14)
ISO = "2025-03-14"
DOTTED = "14.03.2025"


def create_df_with_detected_dates(spark, raw_rows):
    records = [(pos, *row) for pos, row in enumerate(raw_rows)]
    df = table(spark, "row_pos long, delivery_id long, order_date string", records)
    return with_detected_dates(materialize(df.coalesce(2)), FEED_LAYOUT)


@pytest.mark.parametrize(("usual", "other"), [(ISO, DOTTED), (DOTTED, ISO)])
def test_exports_in_most_common_format_are_not_shuffled(
    spark, as_if_large, usual, other
):
    df = create_df_with_detected_dates(
        spark, [(1, usual), (2, usual)] * 100 + [(3, other)] * 2
    )
    assert collect_sorted(df, "order_date") == [(DAY,)] * 202
    assert rows_shuffled(df) <= 2


@pytest.mark.parametrize(("limit", "unreadable"), [(1 << 20, 1), (-1, 1), (-1, 5)])
def test_date_is_null_without_export_key_or_detected_format(
    spark, configure, limit, unreadable
):
    configure({BROADCAST_LIMIT_SETTING: limit})
    raw_rows = [(1, ISO), (1, DOTTED), (2, ISO), (None, ISO)]
    df = create_df_with_detected_dates(
        spark, raw_rows + [(3 + index, "soon") for index in range(unreadable)]
    )
    expected = [("iso", DAY), ("iso", None), ("iso", DAY)] + [(None, None)] * (
        1 + unreadable
    )
    assert [
        row[1:] for row in collect_sorted(df, "row_pos", "date_format", "order_date")
    ] == expected


def test_date_detection_handles_empty_input(spark):
    assert create_df_with_detected_dates(spark, []).collect() == []
