"""Tests that aggregating large tables in compressed batches matches a plain groupBy."""

import random

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col, lit

from ordermill.operators.summing import sum_by
from tests.building import collect_sorted, table


def build_sum_expressions():
    return {"rows": lit(1), "cents": col("cents")}


@pytest.mark.parametrize("keys", [["a.b"], ["run", "a.b"], ["rate"]], ids=str)
def test_batched_aggregation_matches_group_by(spark, keys):
    rng = random.Random(4)
    labels = [*["hot"] * 20, None, "", "Z", "z", "\uffff", "\N{GRINNING FACE}"]
    values = ([None, 0, 1], labels, [0.0, -0.0, float("nan")], [None, -3, 2**53 + 1])
    records = [tuple(map(rng.choice, values)) for _ in range(500)] + [
        (2, "none", 1.0, None)
    ]
    df = table(spark, "run int, `a.b` string, rate double, cents long", records)
    actual, expected = (
        sum_by(df, keys, build_sum_expressions(), num_partitions)
        for num_partitions in (5, 1)
    )
    assert actual.dtypes == expected.dtypes
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))


def test_sum_by_handles_empty_input(spark):
    assert (
        sum_by(
            table(spark, "key string, cents long", []),
            ["key"],
            build_sum_expressions(),
            2,
        ).collect()
        == []
    )


@pytest.mark.parametrize("tasks", [1, 2])
def test_totals_are_exact_up_to_64_bits_and_raise_on_overflow(spark, tasks):
    def compute_totals(cents):
        df = spark.range(2, numPartitions=tasks).withColumns(
            {"key": lit("a"), "cents": cents}
        )
        return collect_sorted(sum_by(df, ["key"], build_sum_expressions(), 2))

    assert compute_totals(lit(2**62) - col("id")) == [("a", 2, 2**63 - 1)]
    with pytest.raises(ArithmeticException):
        compute_totals(lit(2**62))
