"""Repair suggestions for the invalid fields of quarantined rows.

Several methods generate candidate values: parsing the text in another format, imputing the most
frequent value for the product or customer, or reusing the most frequent correction of the same
text. A method's confidence is its accuracy on past corrections for a given sender, field and text
pattern. The candidate with the highest confidence is suggested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    expr,
    inline,
    isnotnull,
    levenshtein,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    to_date,
    translate,
    when,
)

from ordermill.functions.dates import parse_date
from ordermill.functions.money import AMOUNT_TYPE
from ordermill.functions.numbers import parse_number
from ordermill.functions.text import clean_text
from ordermill.model import ORDER_FIELDS, SUPPORTED_STATUSES
from ordermill.operators.corrections import judge_corrections
from ordermill.operators.duplicates import keep_first
from ordermill.operators.joins import lookup
from ordermill.operators.report import argmax_label
from ordermill.operators.rules import RULE_FIELDS, violates, is_accepted
from ordermill.operators.validate import accepted_rows, check_fields
from ordermill.storage.scratch import materialize

# A missing order id cannot be inferred or joined to a correction.
_REPAIRABLE_FIELDS = tuple(name for name in ORDER_FIELDS if name != "order_id")
# Maps each imputable field to the field that usually determines its value.
_LOOKUP_KEY_BY_FIELD = {
    "product_id": "product_name",
    "product_name": "product_id",
    "category": "product_id",
    "unit_price": "product_id",
    "country": "customer_id",
}
_FULLWIDTH_DIGITS = "".join(
    chr(ord("\N{FULLWIDTH DIGIT ZERO}") + digit) for digit in range(10)
)
_ERROR_KEYS = ["row_pos", "field"]
# Number of trials at which a sender's own accuracy has the same weight as the overall accuracy.
_SENDER_PRIOR = 5


def suggest_repairs(
    feed: DataFrame, corrections: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return one row per invalid field of each feed row, with the highest-confidence candidate.

    A row's own correction only contributes to the statistics and is never copied as the suggestion.

    Returns:
        ``row_pos``, ``field``, ``order_id``, ``sender``, the trimmed ``faulty_value``, and
        ``suggested_value``, ``method`` and ``confidence``, which are null if there is no candidate.
    """
    source_cols = {f"sent_{name}": clean_text(col(name)) for name in _REPAIRABLE_FIELDS}
    validated = check_fields(feed.withColumns(source_cols))
    errors = materialize(_get_field_errors(validated, corrections, deliveries))
    candidates = materialize(
        _rule_based_candidates(errors).unionByName(
            _most_frequent_value_candidates(errors, validated)
        )
    )
    scored = _with_confidence(candidates).unionByName(
        _correction_history_candidates(errors)
    )
    best = keep_first(scored, _ERROR_KEYS, desc("confidence"), "method")
    return errors.select(*_ERROR_KEYS, "order_id", "sender", "faulty_value").join(
        best, _ERROR_KEYS, "left"
    )


def _as_canonical_string(name: str) -> Column:
    """Cast a valid field to the canonical string used to compare candidates and corrections."""
    data_types = {"quantity": "long", "unit_price": AMOUNT_TYPE}
    return col(name).cast(data_types.get(name, "string")).cast("string")


def _get_field_errors(
    validated: DataFrame, corrections: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return one row per invalid field, with its ``corrected`` value if the order was corrected."""
    valid_corrections = accepted_rows(judge_corrections(corrections))
    first_corrections = keep_first(
        valid_corrections, ["order_id"], "sent_at", "change_id"
    ).select(
        "order_id",
        struct(
            *(_as_canonical_string(name).alias(name) for name in _REPAIRABLE_FIELDS)
        ).alias("fix"),
    )
    rejected = lookup(
        validated.filter(~is_accepted()),
        first_corrections,
        ["order_id"],
        spread_by=["row_pos"],
    )
    senders = deliveries.select("delivery_id", "sender")
    rejected = lookup(rejected, senders, ["delivery_id"], spread_by=["row_pos"])

    # Unrelated orders share placeholder ids, so the customer or product must match as well.
    correction = col("fix")
    is_same_order = (correction["customer_id"] == col("customer_id")) | (
        correction["product_id"] == col("product_id")
    )

    def build_field_error(name: str) -> Column:
        details = struct(
            lit(name).alias("field"),
            col(f"sent_{name}").alias("faulty_value"),
            (
                col(_LOOKUP_KEY_BY_FIELD[name])
                if name in _LOOKUP_KEY_BY_FIELD
                else lit(None)
            ).alias("context"),
            when(is_same_order, correction[name]).alias("corrected"),
        )
        return when(
            violates(*(rule for rule, field in RULE_FIELDS.items() if field == name)),
            details,
        )

    errors = inline(array_compact(array(*map(build_field_error, _REPAIRABLE_FIELDS))))
    text = coalesce(lower("faulty_value"), lit(""))
    text_pattern = regexp_replace(regexp_replace(text, r"\p{L}+", "a"), "[0-9]", "9")
    return rejected.select(
        "row_pos", "order_id", "sender", "sent_at", errors
    ).withColumns(
        {"text": text, "shape": text_pattern, "source": coalesce("sender", lit(""))}
    )


def _rule_based_candidates(errors: DataFrame) -> DataFrame:
    """Derive candidates from the invalid text or from other values in the same row."""
    text = col("text")
    digits = regexp_extract(
        translate(text, _FULLWIDTH_DIGITS + ",", "0123456789."), "[0-9.]+", 0
    )
    parsed = errors.withColumn("digits", digits).withColumn(
        "number", parse_number(col("digits"))
    )
    number = col("number")
    quantity = ceil(number).try_cast("long")
    fuzzy_matches = (
        when(levenshtein(text, lit(status), 2) >= 0, status)
        for status in SUPPORTED_STATUSES
    )
    serial_day = when(text.rlike(r"\A[0-9]{5}\z"), text.try_cast("int"))
    methods = {
        ("order_date", "day_first"): parse_date(text, "dotted"),
        ("order_date", "month_first"): parse_date(text, "slashed"),
        ("order_date", "leading_date"): parse_date(
            substring_index(text, " ", 1), "iso"
        ),
        ("order_date", "spreadsheet_day"): date_add(
            expr("DATE'1899-12-30'"), serial_day
        ),
        ("order_date", "day_sent"): to_date("sent_at"),
        ("quantity", "number_in_text"): when(quantity > 0, quantity),
        ("unit_price", "number_in_text"): number.try_cast(AMOUNT_TYPE),
        ("status", "nearest_spelling"): coalesce(*fuzzy_matches),
    }
    candidates = (
        struct(lit(method), when(col("field") == field, value.cast("string")))
        for (field, method), value in methods.items()
    )
    candidate = inline(array(*candidates)).alias("method", "suggested_value")
    return parsed.select(*errors.columns, candidate).filter(
        isnotnull("suggested_value")
    )


def _most_frequent_value_candidates(
    errors: DataFrame, validated: DataFrame
) -> DataFrame:
    """Suggest the most frequent value among valid rows with the same product or customer."""
    field_values = (
        struct(
            lit(name),
            col(key).alias("context"),
            _as_canonical_string(name).alias("value"),
        )
        for name, key in _LOOKUP_KEY_BY_FIELD.items()
    )
    modes = (
        accepted_rows(validated)
        .select(inline(array(*field_values)).alias("field", "context", "value"))
        .groupBy("field", "context", "value")
        .count()
        .groupBy("field", "context")
        .agg(argmax_label("count", "value").alias("suggested_value"))
    )
    candidates = lookup(
        errors, modes, ["field", "context"], spread_by=["row_pos"], how="inner"
    )
    return candidates.withColumn("method", lit("usual_value"))


def _with_confidence(candidates: DataFrame) -> DataFrame:
    """Score candidates by their method's per-sender accuracy, smoothed towards the overall rate."""
    group_keys = ["field", "method", "shape"]
    sender_stats = candidates.groupBy(*group_keys, "source").agg(
        count("corrected").alias("trials"),
        count_if(col("suggested_value") == col("corrected")).alias("hits"),
    )
    window = Window.partitionBy(*group_keys)
    overall_rate = (F.sum("hits").over(window) + 0.5) / (
        F.sum("trials").over(window) + 2
    )
    confidence = (col("hits") + overall_rate * _SENDER_PRIOR) / (
        col("trials") + _SENDER_PRIOR
    )
    scored = lookup(
        candidates,
        sender_stats.withColumn("confidence", confidence),
        [*group_keys, "source"],
        _ERROR_KEYS,
    )
    return scored.select(*_ERROR_KEYS, "suggested_value", "method", "confidence")


def _correction_history_candidates(errors: DataFrame) -> DataFrame:
    """Suggest the most frequent correction of the same text, if at least two orders used it."""
    # Subtract one hit to offset selection bias: the top value was chosen on the same corrections.
    confidence = (F.max("count") - 1) / (F.sum("count") + 1)
    replacements = (
        errors.filter(isnotnull("corrected"))
        .groupBy("field", "text", "corrected")
        .agg(count_distinct("order_id").alias("count"))
        .groupBy("field", "text")
        .agg(
            argmax_label("count", "corrected").alias("suggested_value"),
            confidence.alias("confidence"),
        )
        .filter(col("confidence") > 0)
    )
    candidates = lookup(
        errors, replacements, ["field", "text"], spread_by=["row_pos"], how="inner"
    )
    return candidates.select(
        *_ERROR_KEYS,
        "suggested_value",
        lit("usual_replacement").alias("method"),
        "confidence",
    )
