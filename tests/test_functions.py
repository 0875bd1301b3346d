"""Tests for text cleaning, number and date parsing, and monetary rounding."""

import random
import sys
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from ordermill.functions.dates import parse_any_date
from ordermill.functions.numbers import divide_half_even, rounded_rate, shortest_decimal
from ordermill.functions.text import WHITE_SPACE, clean_text, digest
from ordermill.operators.normalize import normalize_orders, nullify_missing_tokens
from ordermill.operators.pricing import price_orders
from ordermill.operators.validate import accept_orders
from tests.building import collect_by_position, raw_orders, table


def apply_column_function(spark, function, data_type, values):
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(col("value"))).collect()]


def normalize_field_values(spark, field, texts):
    raw_df = raw_orders(spark, *({field: text} for text in texts))
    return dict(zip(texts, collect_by_position(normalize_orders(raw_df), field)))


def test_whitespace_characters_match_python_isspace():
    assert set(WHITE_SPACE) == {
        char for char in map(chr, range(sys.maxunicode)) if char.isspace()
    }


def test_clean_text_matches_python_strip(spark):
    rng = random.Random(1)
    alphabet = (
        WHITE_SPACE + "a~!\x00\x7f\N{ZERO WIDTH SPACE}\N{GRINNING FACE}\xe9\xe0" * 3
    )
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(2000)]
    assert apply_column_function(spark, clean_text, "string", texts) == [
        text.strip() or None for text in texts
    ]


def test_nullifies_only_exact_missing_value_tokens(spark):
    raw_df = raw_orders(
        spark, *({"country": text} for text in ("NA", "null", "", " NA", "na"))
    )
    cleaned_df = nullify_missing_tokens(raw_df, ["country"])
    assert collect_by_position(cleaned_df, "country") == [None, None, None, " NA", "na"]


def test_parses_numbers_as_exact_decimals(spark):
    valid_inputs = {
        "+2": "2",
        "2.": "2",
        ".5": "0.5",
        "1E+3": "1000",
        "\t1.2e1 ": "12",
        "-0": "0",
        "0e99": "0",
        "1e-999999999": "0",
        "1e-0000001": "0.1",
        "0.0000000000000000005": "1e-18",
        "9223372036854775807": "9223372036854775807",
        "-9223372036854775808": "-9223372036854775808",
    }
    invalid_inputs = [
        "1,5",
        "1_0",
        "2d",
        "0x10",
        "inf",
        "NAN",
        ".",
        "-",
        "e5",
        "1e",
        "1e40",
        "1 2",
    ]
    invalid_inputs += [
        "\N{FULLWIDTH DIGIT FIVE}",
        "9223372036854775808",
        "1e99999999999",
    ]
    expected = {text: Decimal(value) for text, value in valid_inputs.items()}
    expected |= dict.fromkeys(invalid_inputs)
    assert normalize_field_values(spark, "quantity", list(expected)) == expected


def test_price_in_cents_must_fit_int64(spark):
    max_price = "92233720368547758.07"
    overflow_price = "92233720368547758.075"
    prices = normalize_field_values(spark, "unit_price", [max_price, overflow_price])
    assert prices == {max_price: Decimal(max_price), overflow_price: None}


def test_dates_must_be_valid_and_well_formed(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        " 2025-01-05T23:59:59": date(2025, 1, 5),
        "2025-01-05 00:00:00": date(2025, 1, 5),
        "1678-01-01": date(1678, 1, 1),
        "2261-12-31": date(2261, 12, 31),
    }
    invalid_inputs = [
        "2025-02-29",
        "2025",
        "2025-1-5",
        "2025-01-05 approx",
        "2025-01-05T24:00:00",
    ]
    invalid_inputs += [
        "2025-01-05 10:00",
        "1677-12-31",
        "2262-01-01",
        "05.01.2025",
        "2025-13-01",
    ]
    expected |= dict.fromkeys(invalid_inputs)
    assert normalize_field_values(spark, "order_date", list(expected)) == expected


def test_parses_dates_in_configured_formats(spark):
    formats = ["dotted", "slashed", "MMM d, yyyy"]
    texts = [
        "05.01.2025",
        "01/05/2025",
        "Jan 5, 2025",
        "2025-01-05",
        "31.02.2025",
        "Jan 5, 9999",
    ]
    parsed_dates = apply_column_function(
        spark, lambda text: parse_any_date(text, formats), "string", texts
    )
    assert parsed_dates == [date(2025, 1, 5)] * 3 + [None] * 3


def test_converts_double_to_shortest_round_trip_decimal(spark):
    rng = random.Random(2)
    values = [1.005, 2.675, 0.1 + 0.2, -0.0, 2e-3]
    values += [rng.uniform(1, 9) * 10.0 ** rng.randrange(17) for _ in range(3000)]
    assert apply_column_function(spark, shortest_decimal, "double", values) == [
        Decimal(repr(x)) for x in values
    ]
    unrepresentable = [float("nan"), float("inf"), 1e300]
    assert (
        apply_column_function(spark, shortest_decimal, "double", unrepresentable)
        == [None] * 3
    )


def test_ratios_round_half_to_even(spark):
    pairs = [
        (numerator, denominator)
        for denominator in (0, 1, 2, 6, 7, 160, 20_000)
        for numerator in range(40)
    ]
    pairs.append((2**63 - 1, 2**62))
    numerator = col("part")
    denominator = col("whole")
    df = table(spark, "part long, whole long", pairs)
    results = df.select(
        divide_half_even(numerator, denominator), rounded_rate(numerator, denominator)
    ).collect()
    exact_ratios = [Fraction(*pair) if pair[1] else Fraction(0) for pair in pairs]
    assert list(map(tuple, results)) == [
        (round(ratio), float(round(ratio, 4))) for ratio in exact_ratios
    ]


def test_prices_round_half_up_before_multiplication(spark):
    prices = ("1.005", "2.675", "0.004", "0.1", "0.004999999999999999")
    raw_df = raw_orders(
        spark, *({"quantity": "3", "unit_price": price} for price in prices)
    )
    orders_df = price_orders(accept_orders(raw_df))
    assert collect_by_position(orders_df, "gross_revenue_cents") == [303, 804, 0, 30, 0]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_revenue_int64_overflow_raises(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    raw_df = raw_orders(spark, {"quantity": "1e18", "unit_price": "1"})
    with pytest.raises(PySparkException, match="64-bit cents"):
        price_orders(accept_orders(raw_df)).collect()


def test_digest_distinguishes_nulls_and_field_boundaries(spark):
    texts = (None, "", "a", "aa", "\xfe", "\xff")
    pairs = [(left, right) for left in texts for right in texts]
    digests_df = table(spark, "a string, b string", pairs).select(
        digest([col("a"), col("b")])
    )
    assert digests_df.distinct().count() == len(pairs)
