"""In-place duplicate flagging produces the same results as shuffle-based validation."""

import random

import pytest
from pyspark.sql.functions import col

from ordermill import DuplicatePolicy, RunSettings
from ordermill.model import DEFAULT_LAYOUT, DEFAULT_SETTINGS
from ordermill.operators.joins import BROADCAST_LIMIT_SETTING, join_flags
from ordermill.operators.summing import ROWS_PER_PARTITION_SETTING
from ordermill.operators.validate import get_first_seen_keys, validate_orders
from ordermill.plans.judging import validate_and_price
from ordermill.storage.scratch import materialize
from tests.building import collect_by_position, raw_orders, collect_sorted, table
from tests.shuffles import (
    REJECTION_REASONS,
    create_wide_orders_df,
    without_wide_shuffles,
)


def test_validation_does_not_shuffle_full_rows(spark):
    with without_wide_shuffles("parquet"):
        result = validate_and_price(
            create_wide_orders_df(spark), DEFAULT_SETTINGS, DEFAULT_LAYOUT
        )
    assert (
        collect_by_position(result.quarantine, "rejection_reasons") == REJECTION_REASONS
    )


@pytest.mark.parametrize("policy", DuplicatePolicy)
def test_verdicts_are_the_same_in_place(spark, policy):
    rng = random.Random(3)
    settings = RunSettings(duplicate_policy=policy)
    order_ids = [None, " ", "7 ", *map(str, range(150))]
    overrides = [
        {
            "order_id": rng.choice(order_ids),
            "quantity": rng.choice("012"),
            "_word": "",
            "_0": "",
        }
        for _ in range(400)
    ]
    previous_df = validate_orders(raw_orders(spark, *overrides[:100]), settings)
    seen_df = materialize(get_first_seen_keys(previous_df, settings))
    raw_df = raw_orders(spark, *overrides[100:], first_pos=-100)
    actual_df, expected_df = (
        validate_orders(raw_df, settings, seen=seen_df, in_place=x)
        for x in (True, False)
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


def test_in_place_results_match_with_partitioned_id_counts(spark, configure):
    configure({ROWS_PER_PARTITION_SETTING: 100})
    test_verdicts_are_the_same_in_place(spark, DEFAULT_SETTINGS.duplicate_policy)


@pytest.mark.parametrize(
    ("kind", "limit"), [("long", 1 << 20), ("long", -1), ("string", 1 << 20)]
)
def test_join_flags_marks_only_matching_rows(spark, configure, kind, limit):
    configure({BROADCAST_LIMIT_SETTING: limit})
    flagged_ids = [-(2**63), -64, -1, 63, 64, 2**63 - 1]
    keys = [
        (run, row_id) for run in "ab" for row_id in (*flagged_ids, -65, 0, 1, 62, 127)
    ]
    df = table(spark, "run string, id long", keys).withColumn(
        "place", col("id").cast(kind)
    )
    source_df = df.filter("run = 'a'")
    flags = {"hit": col("id").isin(flagged_ids)}
    actual_df = join_flags(df, source_df, ["run", "place"], flags)
    expected = [
        (run, row_id, run == "a" and row_id in flagged_ids)
        for run, row_id in sorted(keys)
    ]
    assert collect_sorted(actual_df, "run", "id", "hit") == expected
