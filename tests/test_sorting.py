"""Tests that sorting large tables in compressed batches matches a plain orderBy."""

import random
from datetime import date
from decimal import Decimal

import pytest

from ordermill.operators.sorting import ROWS_PER_RANGE_SETTING, sort_rows
from ordermill.operators.summaries import MEASURES, format_for_export
from tests.building import table
from tests.shuffles import rows_shuffled


@pytest.mark.parametrize(
    "keys", [["place"], ["run", "place"]], ids=["one key", "two keys"]
)
def test_batched_sort_matches_order_by(spark, configure, keys):
    configure({ROWS_PER_RANGE_SETTING: 250})
    rng = random.Random(5)
    runs = [*["hot"] * 20, None, "", "Z", "\uffff", "\N{GRINNING FACE}"]
    values = [
        (None, None, None),
        ("", date(1678, 1, 1), Decimal("-1e-18")),
        ("a\nb", None, 7),
    ]
    positions = rng.sample(range(-(2**61), 2**61), 1000)
    records = [
        (rng.choice(runs), position, *rng.choice(values)) for position in positions
    ]
    schema = "run string, place long, `a.b` string, day date, price decimal(38,18)"
    df = table(spark, schema, records).coalesce(4)
    sorted_df = sort_rows(df, keys)
    assert sorted_df.collect() == df.orderBy(*keys).collect()
    assert rows_shuffled(sorted_df) <= 16


def test_sort_rows_handles_empty_input(spark):
    assert sort_rows(spark.range(0), ["id"]).collect() == []


def test_batched_sort_of_stored_summary_matches_default_export_order(spark, configure):
    configure({ROWS_PER_RANGE_SETTING: 110})
    rng = random.Random(8)
    labels = [None, "", "Z", "a", "\uffff", "\N{GRINNING FACE}"]
    keys = [
        (run, a, b, c)
        for run in (None, 1)
        for a in labels
        for b in labels
        for c in labels
    ]
    records = [
        (*key, 1, 1, 500, rng.choice([0, 500])) for key in rng.sample(keys, len(keys))
    ]
    measures = ", ".join(f"{name} long" for name in MEASURES)
    schema = (
        f"run long, product_id string, product_name string, category string, {measures}"
    )
    summary = table(spark, schema, records).coalesce(4)
    export_df = format_for_export("product", summary, ["run"], stored=True)
    assert (
        export_df.collect() == format_for_export("product", summary, ["run"]).collect()
    )
    assert rows_shuffled(export_df) <= 16
