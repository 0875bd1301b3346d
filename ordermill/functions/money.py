"""Monetary values are aggregated as integer cents and converted to decimals only for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, raise_error, try_multiply

from ordermill.functions.numbers import divide_half_even

AMOUNT_TYPE = "decimal(20,2)"


def to_cents(price: Column) -> Column:
    """Convert a decimal price to integer cents, rounding half up: 1.005 becomes 101."""
    return (price.cast(AMOUNT_TYPE) * 100).cast("long")


def to_amount(cents: Column | str) -> Column:
    """Convert integer cents to an amount with two decimal places."""
    cents = col(cents) if isinstance(cents, str) else cents
    return (cents.cast("decimal(20,0)") * expr("0.01")).cast(AMOUNT_TYPE)


def line_total(quantity: Column, price_cents: Column) -> Column:
    """Multiply quantity by price in cents, failing the job on 64-bit overflow."""
    overflow = raise_error("an order's gross revenue does not fit 64-bit cents")
    return coalesce(try_multiply(quantity, price_cents), overflow)


def average_amount(cents: Column, order_count: Column) -> Column:
    """Return the average amount per order, rounded half to even, or 0 if there are no orders."""
    return to_amount(divide_half_even(cents, order_count))
