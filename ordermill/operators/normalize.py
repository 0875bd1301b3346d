"""Normalization of raw order fields into clean, typed values. Unparseable values become null."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, to_date, when

from ordermill.functions.columns import built_once, column
from ordermill.functions.dates import parse_any_date
from ordermill.functions.numbers import NUMBER_TYPE, parse_number, shortest_decimal
from ordermill.functions.text import MISSING_TOKENS, clean_text
from ordermill.model import DEFAULT_SETTINGS, ORDER_FIELDS
from ordermill.operators.schema import require_order_columns

FLOAT_TYPES = ("float", "double")
_DATE_TYPES = ("date", "timestamp", "timestamp_ntz")

# Quantities, and prices once rounded to cents, must fit a signed 64-bit integer.
_QUANTITY_RANGE = (-(2**63), 2**63 - 1)
_PRICE_RANGE = (
    Decimal("-92233720368547758.084999999999999999"),
    Decimal("92233720368547758.074999999999999999"),
)


def nullify_missing_tokens(
    df: DataFrame, fields: Iterable[str], tokens: Collection[str] = MISSING_TOKENS
) -> DataFrame:
    """Set string ``fields`` to null where the untrimmed value equals a missing-value token.

    Intended for CSV input only. In an already typed table, the country ``NA`` means Namibia.
    """
    return df.withColumns(
        {name: _null_if_token(name, tuple(tokens)) for name in fields}
    )


def normalize_orders(
    raw_df: DataFrame, date_formats: Sequence[str] = DEFAULT_SETTINGS.date_formats
) -> DataFrame:
    """Normalize the ten order fields, leaving other columns unchanged.

    Strings are trimmed, blanks become null and the status is lower-cased. ``order_date`` becomes a
    date; ``quantity`` and ``unit_price`` become decimals with scale 18. Each of these three input
    columns may be a string or already typed.
    """
    require_order_columns(raw_df.columns)
    field_types = tuple(
        (name, dtype) for name, dtype in raw_df.dtypes if name in ORDER_FIELDS
    )
    trimmed, parsed, range_checked = _build_cleaning_steps(
        field_types, tuple(date_formats)
    )
    return raw_df.withColumns(trimmed).withColumns(parsed).withColumns(range_checked)


@built_once
def _null_if_token(name: str, tokens: tuple[str, ...]) -> Column:
    return when(~column(name).isin(*tokens), column(name))


@built_once
def _build_cleaning_steps(
    field_types: tuple[tuple[str, str], ...], date_formats: tuple[str, ...]
) -> tuple[dict[str, Column], ...]:
    dtypes = dict(field_types)
    converted = {
        name: shortest_decimal(col(name))
        for name in ("quantity", "unit_price")
        if dtypes[name] in FLOAT_TYPES
    }
    if dtypes["order_date"] in _DATE_TYPES:
        converted["order_date"] = to_date("order_date")

    trimmed = {
        name: clean_text(col(name)) for name in ORDER_FIELDS if name not in converted
    }
    parsed = {
        "order_date": parse_any_date(col("order_date"), date_formats),
        "quantity": parse_number(col("quantity")),
        "unit_price": parse_number(col("unit_price")),
        "status": lower("status"),
    }
    range_checked = {
        "quantity": _null_if_out_of_range(col("quantity"), *_QUANTITY_RANGE),
        "unit_price": _null_if_out_of_range(col("unit_price"), *_PRICE_RANGE),
    }
    return trimmed, parsed | converted, range_checked


def _null_if_out_of_range(
    value: Column, min_value: int | Decimal, max_value: int | Decimal
) -> Column:
    bounds = (lit(str(bound)).cast(NUMBER_TYPE) for bound in (min_value, max_value))
    return when(value.between(*bounds), value)
