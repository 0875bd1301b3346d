"""Revenue calculation for accepted orders, in exact integer cents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_multiply, when

from ordermill.functions.columns import built_once
from ordermill.functions.dates import format_month
from ordermill.functions.money import AMOUNT_TYPE, line_total, to_amount, to_cents
from ordermill.functions.text import is_in
from ordermill.model import REVENUE_STATUSES, StatusSet

# Internal columns used to aggregate monetary amounts. They are never exported.
CENT_COLUMNS = ("gross_revenue_cents", "revenue_cents")


def gross_cents() -> Column:
    """Return an order's quantity times its unit price, rounding the price to cents first."""
    return line_total(col("quantity").cast("long"), to_cents(col("unit_price")))


def recognize_revenue(
    gross: Column, revenue_statuses: StatusSet = REVENUE_STATUSES
) -> Column:
    """Return ``gross`` if the order's status is in ``revenue_statuses``, otherwise 0."""
    return when(is_in(col("status"), revenue_statuses), gross).otherwise(0)


def price_orders(
    orders: DataFrame, revenue_statuses: StatusSet = REVENUE_STATUSES
) -> DataFrame:
    """Round ``unit_price`` to cents and add each accepted order's revenue and month.

    ``gross_revenue`` applies to every status and ``sales_revenue`` only to ``revenue_statuses``.
    Both are also added in integer cents, as ``gross_revenue_cents`` and ``revenue_cents``.
    """
    return with_display_columns(with_revenue_cents(orders, lit(True), revenue_statuses))


def with_revenue_cents(
    df: DataFrame, is_priceable: Column, revenue_statuses: StatusSet = REVENUE_STATUSES
) -> DataFrame:
    """Add only the two cent columns, which are null unless ``is_priceable`` is true."""
    for name, cents in _cent_columns(revenue_statuses).items():
        df = df.withColumn(name, when(is_priceable, cents))
    return df


def revenue_fits_int64() -> Column:
    """Return whether an accepted order's gross revenue in cents fits in a 64-bit integer."""
    return try_multiply(
        col("quantity").cast("long"), to_cents(col("unit_price"))
    ).isNotNull()


def with_display_columns(orders: DataFrame) -> DataFrame:
    """Add the remaining ``price_orders`` columns to accepted orders that have the cent columns."""
    return orders.withColumns(_display_columns())


def drop_cent_columns(df: DataFrame) -> DataFrame:
    """Drop the internal cent columns before ``df`` is exposed to consumers."""
    return df.drop(*CENT_COLUMNS)


@built_once
def _cent_columns(revenue_statuses: StatusSet) -> dict[str, Column]:
    return {
        "gross_revenue_cents": gross_cents(),
        "revenue_cents": recognize_revenue(
            col("gross_revenue_cents"), revenue_statuses
        ),
    }


@built_once
def _display_columns() -> dict[str, Column]:
    return {
        "unit_price": col("unit_price").cast(AMOUNT_TYPE),
        "gross_revenue": to_amount("gross_revenue_cents"),
        "sales_revenue": to_amount("revenue_cents"),
        "order_month": format_month("order_date"),
    }
