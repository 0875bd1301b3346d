"""Exact numeric parsing, rounding and division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

NUMBER_TYPE = "decimal(38,18)"

_MANTISSA = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN = _MANTISSA + r"\z"
_SCIENTIFIC = _MANTISSA + r"[eE][+-]?[0-9]++\z"
# Matches zero with any exponent, which the cast rejects, or a negative exponent so large that the
# cast would take minutes to expand it.
_ZERO_OR_UNDERFLOW = r"\A[+-]?[0.]++[eE]|[eE]-0*+[0-9]{6}"


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal with optional sign, point and exponent, rounding half up to 18 places.

    Returns null for anything else, including infinities, non-ASCII digits and values that overflow.
    """
    number = text.try_cast(NUMBER_TYPE)
    scientific = when(
        text.rlike(_ZERO_OR_UNDERFLOW), lit(0).cast(NUMBER_TYPE)
    ).otherwise(number)
    return when(text.rlike(_PLAIN), number).when(text.rlike(_SCIENTIFIC), scientific)


def shortest_decimal(value: Column) -> Column:
    """Return the shortest decimal that round-trips to the float ``value``, or null if not finite.

    A negative value stays negative, even if it is too small for 18 decimal places.
    """
    underflows = (value < 0) & (value > -1e-18)
    number = (
        when(underflows, "-1e-18").otherwise(value.cast("string")).try_cast(NUMBER_TYPE)
    )
    # At 1e16 and above, Java 17 prints more digits than are needed to round-trip the value.
    candidates = [F.round(number, scale).try_cast(NUMBER_TYPE) for scale in (-2, -1)]
    shortest = coalesce(
        *(when(rounded.cast("double") == value, rounded) for rounded in candidates)
    )
    return coalesce(when(F.abs(value) >= 1e16, shortest), number)


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide two non-negative integers, rounding half to even. Return 0 for a zero divisor.

    Uses the remainder to avoid double rounding.
    """
    dividend = dividend.cast("decimal(30,0)")
    quotient = call_function("div", dividend, divisor)
    twice_remainder = dividend % divisor * 2
    rounds_up = twice_remainder + quotient % 2 > divisor
    return when(divisor > 0, quotient + rounds_up.cast("long")).otherwise(0)


def rounded_rate(numerator: Column, denominator: Column) -> Column:
    """Return the ratio rounded half to even to four decimal places, or 0 for a zero denominator."""
    return (
        divide_half_even(numerator.cast("decimal(20,0)") * 10_000, denominator) / 10_000
    )


def share(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio, or 0 for a zero denominator."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))
