"""Order table schema and run settings."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from decimal import Decimal
from enum import StrEnum

from pyspark.sql import Column, DataFrame

# The ten required columns of an order table.
ORDER_FIELDS = (
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "country",
    "status",
)

# Columns added by validation and pricing. Extra input columns with these names are renamed.
DERIVED_COLUMNS = (
    *("row_digest", "fault_mask", "rejection_reasons", "date_format", "order_month"),
    *("gross_revenue", "sales_revenue", "gross_revenue_cents", "revenue_cents"),
    *("_is_original", "_owns_id", "_place", "_salt", "_overflows"),
)

# The statuses accepted by default, and the subset that counts towards revenue.
SUPPORTED_STATUSES = ("pending", "completed", "shipped", "cancelled")
REVENUE_STATUSES = ("completed", "shipped")

# One status set for the whole table, or an array column with the statuses for each row's run.
StatusSet = Collection[str] | Column


class DuplicatePolicy(StrEnum):
    """Which row takes precedence when deduplicating by order id."""

    FIRST_SEEN = "first_seen"
    FIRST_VALID = "first_valid"


@dataclass(frozen=True)
class RunSettings:
    """The business rules and quality gates of a run.

    Attributes:
        supported_statuses: Statuses that are accepted, compared with the lower-cased status.
        revenue_statuses: Statuses whose gross revenue is recognised.
        duplicate_policy: With ``FIRST_VALID``, an invalid row does not block a later valid one.
        date_formats: iso, dotted, slashed or Spark datetime patterns, tried in the order given.
        detect_dates: Instead, infer each export's date format from its first parseable date.
        strict: Fail the run, after publishing, if any row was rejected.
        max_rejection_rate: Fail the run, after publishing, if the rejection rate exceeds this.
    """

    supported_statuses: StatusSet = SUPPORTED_STATUSES
    revenue_statuses: StatusSet = REVENUE_STATUSES
    duplicate_policy: DuplicatePolicy = DuplicatePolicy.FIRST_SEEN
    date_formats: tuple[str, ...] = ("iso",)
    strict: bool = False
    max_rejection_rate: Decimal | float | None = None
    detect_dates: bool = False

    def __post_init__(self) -> None:
        if isinstance(self.supported_statuses, str) or isinstance(
            self.revenue_statuses, str
        ):
            raise ValueError("a status set is a collection of statuses, not one text")
        if self.duplicate_policy not in tuple(DuplicatePolicy):
            raise ValueError(f"unknown duplicate policy: {self.duplicate_policy!r}")
        if (
            self.max_rejection_rate is not None
            and not 0 <= self.max_rejection_rate <= 1
        ):
            raise ValueError("max_rejection_rate must lie between 0 and 1")


@dataclass(frozen=True)
class RowLayout:
    """Identifies the ordering, key and metadata columns of an order table.

    A DataFrame has no row order, so keeping the first of two duplicates needs a position column.

    Attributes:
        position: Columns that order the rows of a run. Unique within the run and never null.
        run_keys: Non-null columns that divide the table into independent runs, such as a file id.
        metadata: Additional passthrough columns, excluded from comparisons.
        export_keys: The subset of these columns that identifies an export in a run. Never null.
    """

    position: tuple[str, ...] = ("row_pos",)
    run_keys: tuple[str, ...] = ()
    metadata: tuple[str, ...] = ()
    export_keys: tuple[str, ...] = ()

    @property
    def row_key(self) -> list[str]:
        """The columns that uniquely identify a row across all runs."""
        return [*self.run_keys, *self.position]

    def fields(self, df: DataFrame) -> list[str]:
        """Return the sender-provided columns of ``df``: the order fields and any extra columns."""
        layout_cols = {*self.row_key, *self.metadata}
        return [name for name in df.columns if name not in layout_cols]

    def carrying(self, *names: str) -> RowLayout:
        """Return a copy of this layout with additional metadata columns."""
        return replace(self, metadata=(*self.metadata, *names))


DEFAULT_SETTINGS = RunSettings()
DEFAULT_LAYOUT = RowLayout()
