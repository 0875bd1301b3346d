"""Data quality diagnostics for a feed: column profiles, rule violations and revenue impact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    length,
    lit,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ordermill.functions.columns import column
from ordermill.functions.dates import format_month
from ordermill.functions.money import to_amount
from ordermill.functions.numbers import total
from ordermill.functions.text import MISSING_TOKENS, trim_white_space
from ordermill.model import DEFAULT_LAYOUT, DEFAULT_SETTINGS, RowLayout, RunSettings
from ordermill.operators.pricing import with_revenue_cents
from ordermill.operators.rules import (
    DUPLICATE_RULES,
    FAULT_MASK,
    FIELD_RULES,
    RULE_FIELDS,
    violates,
    violated_rules,
    is_accepted,
    rejection_reasons,
)
from ordermill.operators.validate import check_fields
from ordermill.storage.scratch import materialize

# Rules that check for invalid field values, as opposed to missing ones.
VALUE_RULES = {
    rule: field
    for rule, field in RULE_FIELDS.items()
    if field and not rule.startswith("missing_")
}
_AMOUNT_RULES = [
    rule for rule, field in RULE_FIELDS.items() if field in ("quantity", "unit_price")
]


def profile_columns(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Profile text fields: null, missing-token, blank, padded, distinct counts and max length."""
    value_counts = (
        df.unpivot([], [column(name) for name in fields], "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    value = col("value")
    trimmed = trim_white_space(value)
    value_kind = (
        when(value.isNull(), "null")
        .when(value.isin(*MISSING_TOKENS), "token")
        .when(trimmed == "", "blank")
        .when(trimmed != value, "padded")
    )
    # Add a placeholder row (null count) per field so every field appears even for empty input.
    placeholders = df.sparkSession.range(1).select(
        explode(lit(list(fields))).alias("column_name")
    )
    return (
        value_counts.withColumn("kind", value_kind)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *(
                total(when(col("kind") == kind, col("count"))).alias(f"{kind}_rows")
                for kind in ("null", "token", "blank", "padded")
            ),
            count("value").alias("distinct_values"),
            F.max(length("value")).alias("max_length"),
        )
    )


def get_top_invalid_values(validated: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` most frequent raw values that violate each rule in ``VALUE_RULES``.

    Args:
        validated: Validated rows with each field's original value in ``raw_<field>``.
    """
    violations = array(
        *(
            when(violates(rule), struct(lit(rule), col(f"raw_{field}").alias("raw")))
            for rule, field in VALUE_RULES.items()
        )
    )
    rank_window = Window.partitionBy("rule_name").orderBy(
        desc("row_count"), "raw_value"
    )
    return (
        validated.filter(violates(*VALUE_RULES))
        .select(inline(array_compact(violations)).alias("rule_name", "raw_value"))
        .groupBy("rule_name", "raw_value")
        .agg(count("*").alias("row_count"))
        .withColumn("value_rank", row_number().over(rank_window))
        .filter(col("value_rank") <= top)
        .select("rule_name", "value_rank", "raw_value", "row_count")
    )


def compute_rule_cooccurrence(validated: DataFrame) -> DataFrame:
    """Compute the row count and Jaccard ``overlap`` for each pair of rules violated together.

    Rows are aggregated by fault mask first, so later steps start from at most 2**14 rows.
    """
    violations = (
        validated.groupBy(FAULT_MASK)
        .count()
        .select(
            FAULT_MASK, "count", posexplode(violated_rules()).alias("place", "rule")
        )
        .withColumn("rows", F.sum("count").over(Window.partitionBy("rule")))
    )
    rules_by_mask = violations.groupBy(FAULT_MASK, "count").agg(
        collect_list(struct("place", "rule", "rows")).alias("rules")
    )
    union_count = col("rows_a") + col("rows_b") - col("both_rows")
    return (
        rules_by_mask.select("*", inline("rules").alias("place_a", "rule_a", "rows_a"))
        .select("*", inline("rules").alias("place_b", "rule_b", "rows_b"))
        .filter(col("place_a") < col("place_b"))
        .groupBy("rule_a", "rule_b", "rows_a", "rows_b")
        .agg(F.sum("count").alias("both_rows"))
        .select("rule_a", "rule_b", "both_rows", "rows_a", "rows_b")
        .withColumn("overlap", col("both_rows") / union_count)
    )


def compute_quarantined_revenue(
    validated: DataFrame, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the potential revenue of rejected rows per month and first rejection reason.

    Duplicates are excluded because fixing them recovers no revenue. Rows with an invalid or
    missing quantity or price are counted but not priced.
    """
    quarantined = validated.filter(~is_accepted() & ~violates(*DUPLICATE_RULES))
    return (
        with_revenue_cents(
            quarantined, ~violates(*_AMOUNT_RULES), settings.revenue_statuses
        )
        .groupBy(
            format_month("order_date").alias("order_month"),
            violated_rules()[0].alias("first_reason"),
        )
        .agg(
            count("*").alias("row_count"),
            count("gross_revenue_cents").alias("priced_rows"),
            to_amount(total("gross_revenue_cents")).alias("held_gross_revenue"),
            to_amount(total("revenue_cents")).alias("held_revenue"),
        )
    )


def sample_per_rule(
    validated: DataFrame, size: int, seed: int = 0, layout: RowLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Uniformly sample up to ``size`` rows per violated rule, so rare violations are represented.

    Rows are selected by a seeded hash of their key, so task retries produce the same sample.

    Returns:
        ``rule_name``, ``sample_no``, the ``rule_rows`` count and the columns of ``validated``.
    """
    rejected = materialize(validated.filter(~is_accepted()).drop("rejection_reasons"))
    violations = rejected.withColumn("rule_name", explode(violated_rules()))
    sample_hash = xxhash64(lit(seed), "rule_name", *layout.row_key)
    sample_window = Window.partitionBy("rule_name").orderBy(
        sample_hash, *layout.row_key
    )
    return (
        violations.withColumn("sample_no", row_number().over(sample_window))
        .filter(col("sample_no") <= size)
        .join(
            violations.groupBy("rule_name").agg(count("*").alias("rule_rows")),
            "rule_name",
        )
        .select("rule_name", "sample_no", "rule_rows", *map(column, rejected.columns))
        .withColumn("rejection_reasons", rejection_reasons())
        .drop(FAULT_MASK)
    )


def estimate_issue_rates(
    raw: DataFrame,
    fraction: float,
    seed: int = 0,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate each field rule's violation rate from a random ``fraction`` of the rows."""
    rule_counts = array(
        *(struct(lit(rule), count_if(violates(rule))) for rule in FIELD_RULES)
    )
    return (
        check_fields(raw.sample(fraction, seed), settings)
        .agg(count("*").alias("sampled_rows"), rule_counts.alias("hits"))
        .select("sampled_rows", inline("hits").alias("rule_name", "sample_hits"))
        .select("rule_name", "sampled_rows", "sample_hits")
        .withColumn("estimated_rate", try_divide("sample_hits", "sampled_rows"))
    )
