"""The fourteen validation rules for order rows.

Each row's validation result is an integer bitmask, ``fault_mask``, with one bit per rule. Only the
mask is shuffled; the human-readable ``rejection_reasons`` are derived from it afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    find_in_set,
    isnull,
    lit,
    split,
    when,
)

from ordermill.functions.columns import built_once
from ordermill.functions.text import is_in
from ordermill.model import StatusSet

FAULT_MASK = "fault_mask"

# Maps each rule name to the field it validates, in reporting order.
RULE_FIELDS = {
    "duplicate_row": None,
    "missing_order_id": "order_id",
    "duplicate_order_id": "order_id",
    "invalid_order_date": "order_date",
    "missing_customer_id": "customer_id",
    "missing_product_id": "product_id",
    "missing_product_name": "product_name",
    "missing_category": "category",
    "missing_country": "country",
    "invalid_quantity_type": "quantity",
    "non_positive_quantity": "quantity",
    "invalid_unit_price_type": "unit_price",
    "negative_unit_price": "unit_price",
    "unsupported_status": "status",
}
RULES = tuple(RULE_FIELDS)
DUPLICATE_RULES = ("duplicate_row", "duplicate_order_id")
# Rules that can be evaluated on a single row.
FIELD_RULES = tuple(rule for rule in RULES if rule not in DUPLICATE_RULES)


def field_checks(supported_statuses: StatusSet) -> dict[str, Column]:
    """Return the violation condition of each field rule, for normalised rows."""
    quantity = col("quantity")
    price = col("unit_price")
    null_checks = {
        rule: isnull(RULE_FIELDS[rule]) for rule in RULES if rule.startswith("missing_")
    }
    return null_checks | {
        "invalid_order_date": isnull("order_date"),
        "invalid_quantity_type": quantity.isNull()
        | (quantity != quantity.cast("long")),
        "non_positive_quantity": quantity <= 0,
        "invalid_unit_price_type": price.isNull(),
        "negative_unit_price": price < 0,
        "unsupported_status": ~is_in(col("status"), supported_statuses),
    }


@built_once
def field_faults(supported_statuses: StatusSet) -> Column:
    """Return the fault mask of the field rules for a normalised row."""
    return build_fault_mask(field_checks(supported_statuses))


def build_fault_mask(checks: Mapping[str, Column]) -> Column:
    """Build a mask with a bit set for each rule whose condition is true. Null counts as false."""
    return reduce(
        add,
        (when(cond, _rule_bitmask(rule)).otherwise(0) for rule, cond in checks.items()),
    )


def violates(*rules: str) -> Column:
    """Return whether a validated row violates any of ``rules``."""
    return expr(f"({FAULT_MASK} & {_rule_bitmask(*rules)}) != 0")


def is_accepted() -> Column:
    """Return whether a validated row passes all rules."""
    return col(FAULT_MASK) == 0


@built_once
def rejection_reasons() -> Column:
    """Return a row's violated rules, ``;``-separated in reporting order, or an empty string."""
    return concat_ws(";", *(when(violates(rule), rule) for rule in RULES))


def violated_rules() -> Column:
    """Return a row's violated rules as an array in reporting order, or null if there are none."""
    return when(~is_accepted(), split(rejection_reasons(), ";"))


def rule_number(rule_name: Column) -> Column:
    """Return a rule's 1-based position in reporting order."""
    return find_in_set(rule_name, lit(",".join(RULES)))


def _rule_bitmask(*rules: str) -> int:
    return sum(1 << RULES.index(rule) for rule in rules)
