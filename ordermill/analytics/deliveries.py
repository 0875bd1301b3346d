"""Data quality metrics per sender and delivery. Feed rows join to deliveries on ``delivery_id``."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    element_at,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from ordermill.functions.dates import format_month
from ordermill.operators.report import row_counts
from ordermill.operators.rules import RULES, violates, is_accepted
from ordermill.operators.sequences import RunningSum, SlicedWindow


def compute_sender_quality_trend(
    validated: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Compute the rejection rate and most violated rule per sender and month received.

    Rows from unregistered deliveries are grouped under a null sender and month.
    """
    per_delivery = validated.groupBy("delivery_id").agg(
        *row_counts(), *(count_if(violates(rule)).alias(rule) for rule in RULES)
    )
    max_violations = array_max("hits")
    top_rule = element_at(
        lit(list(RULES)), array_position("hits", max_violations).cast("int")
    )
    return (
        per_delivery.join(deliveries, "delivery_id", "left")
        .groupBy("sender", format_month("received_at").alias("received_month"))
        .agg(
            count("*").alias("delivery_count"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("rejected_records").alias("rejected_records"),
            array(*map(F.sum, RULES)).alias("hits"),
        )
        .withColumn("rejection_rate", col("rejected_records") / col("total_orders"))
        .withColumn("top_rule", when(max_violations > 0, top_rule))
        .drop("hits")
    )


def detect_quality_drift(
    checked: DataFrame,
    deliveries: DataFrame,
    baseline_deliveries: int = 10,
    tolerance: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Flag deliveries whose fault rate exceeds the sender's baseline by more than ``tolerance``.

    The baseline covers the sender's previous ``baseline_deliveries`` deliveries. It is computed as
    the difference of two running sums to avoid partition skew from high-volume senders.

    Args:
        checked: Feed rows after ``check_fields``. Duplicates do not count as export faults.
    """
    counts = checked.groupBy("delivery_id").agg(
        count("*").alias("total_rows"), count_if(~is_accepted()).alias("faulty_rows")
    )
    metadata = deliveries.select("delivery_id", "sender", "received_at").filter(
        isnotnull("sender")
    )
    rows = col("total_rows")
    faults = col("faulty_rows")
    running_totals = (
        SlicedWindow.of(
            metadata.join(counts, "delivery_id"),
            ["sender"],
            "received_at",
            "delivery_id",
        )
        .scan(
            number=RunningSum(lit(1)), rows=RunningSum(rows), faults=RunningSum(faults)
        )
        .rows
    )
    lagged_totals = running_totals.select(
        "sender",
        (col("number") + baseline_deliveries + 1).alias("number"),
        col("rows").alias("expired_rows"),
        col("faults").alias("expired_faults"),
    )
    base_rows = col("rows") - rows - zeroifnull("expired_rows")
    base_faults = col("faults") - faults - zeroifnull("expired_faults")
    rows_dec = rows.cast("decimal(20,0)")
    faults_dec = faults.cast("decimal(20,0)")
    # Cross-multiply to compare the rates exactly, over a common denominator.
    excess = faults_dec * base_rows - rows_dec * base_faults
    denominator = rows_dec * base_rows
    return running_totals.join(lagged_totals, ["sender", "number"], "left").select(
        "delivery_id",
        "sender",
        rows,
        faults,
        (faults / rows).alias("fault_rate"),
        try_divide(base_faults, base_rows).alias("baseline_rate"),
        (excess * tolerance.denominator > denominator * tolerance.numerator).alias(
            "alert"
        ),
    )
