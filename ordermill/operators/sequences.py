"""Running totals and previous/next values over sorted groups of any size, up to the whole table.

A window function processes each group in a single task. This module sorts the rows globally first,
which splits large groups into evenly sized range partitions (slices). Windows then run within each
slice, which receives the state it needs from the rest of its group as a single carry value::

    ranked = SlicedWindow.of(customers, [], F.desc("revenue"), "customer_id").scan(
        rank=RunningSum(F.lit(1)), cumulative_revenue=RunningSum(F.col("revenue"))
    )
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    first,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from ordermill.storage.scratch import materialize, scratch_folder

_SLICE, _PLACE = "_slice", "_place"


class WindowStep(Protocol):
    """A window computation whose state can be carried across the slices of a group."""

    def of_slice(self) -> Column:
        """Return the partial aggregate that one slice contributes to its group's other slices."""

    def carry(self, slice_value: Column, group_window: WindowSpec) -> Column:
        """Return a slice's carry value, using a window over its group's ``of_slice`` values."""

    def of_row(self, carry_value: Column, slice_window: WindowSpec) -> Column:
        """Return a row's result from ``carry_value`` and a window over its slice of the group."""


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum of a non-null ``value`` within the group, including the current row."""

    value: Column

    def of_slice(self) -> Column:
        return F.sum(self.value)

    def carry(self, slice_value: Column, group_window: WindowSpec) -> Column:
        return F.sum(slice_value).over(_preceding_frame(group_window.orderBy(_SLICE)))

    def of_row(self, carry_value: Column, slice_window: WindowSpec) -> Column:
        running_window = slice_window.orderBy(_PLACE).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return F.sum(self.value).over(running_window) + coalesce(carry_value, lit(0))


@dataclass(frozen=True)
class First:
    """The ``value`` of the first row in the group. ``value`` must be non-null."""

    value: Column

    def of_slice(self) -> Column:
        return min_by(self.value, _PLACE)

    def carry(self, slice_value: Column, group_window: WindowSpec) -> Column:
        return first(slice_value).over(_preceding_frame(group_window.orderBy(_SLICE)))

    def of_row(self, carry_value: Column, slice_window: WindowSpec) -> Column:
        running_window = slice_window.orderBy(_PLACE).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return coalesce(carry_value, first(self.value).over(running_window))


@dataclass(frozen=True)
class Previous:
    """The nearest non-null ``value`` before the current row in its group."""

    value: Column

    def of_slice(self) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), self._rank(_PLACE)))

    def carry(self, slice_value: Column, group_window: WindowSpec) -> Column:
        return last(slice_value, True).over(
            _preceding_frame(group_window.orderBy(self._rank(_SLICE)))
        )

    def of_row(self, carry_value: Column, slice_window: WindowSpec) -> Column:
        nearest = last(self.value, True).over(
            _preceding_frame(slice_window.orderBy(self._rank(_PLACE)))
        )
        return coalesce(nearest, carry_value)

    def _rank(self, name: str) -> Column:
        return col(name)


class Next(Previous):
    """The nearest non-null ``value`` after the current row in its group."""

    def _rank(self, name: str) -> Column:
        return -col(name)


@dataclass(frozen=True)
class SlicedWindow:
    """Sorted groups of rows, range-partitioned into slices."""

    sliced: DataFrame
    keys: tuple[str, ...]
    slice_count: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], *order_by: Column | str
    ) -> SlicedWindow:
        """Group ``df`` by non-null ``keys`` and sort each group by ``order_by`` (no ties allowed).

        The slices are materialized because Spark resamples the range bounds on every execution.
        """
        position_columns = {
            _SLICE: spark_partition_id(),
            _PLACE: monotonically_increasing_id(),
        }
        folder = scratch_folder(df.sparkSession, "slices")
        sliced = materialize(
            df.orderBy(*keys, *order_by).withColumns(position_columns), folder
        )
        return cls(sliced, tuple(keys), folder.part_count())

    @property
    def rows(self) -> DataFrame:
        """The input rows, including all columns added by ``scan``."""
        return self.sliced.drop(_SLICE, _PLACE)

    def scan(self, **steps: WindowStep) -> SlicedWindow:
        """Add one column per named step."""
        partition_keys = [*self.keys, _SLICE]
        slice_window = Window.partitionBy(*partition_keys)
        if self.slice_count > 1:
            df = self.sliced.join(
                broadcast(self._carries(steps)), partition_keys, "left"
            )
            carries = {name: col("_carried")[name] for name in steps}
        else:
            df, carries = self.sliced, dict.fromkeys(steps, lit(None))
        results = {
            name: step.of_row(carries[name], slice_window)
            for name, step in steps.items()
        }
        return replace(self, sliced=df.withColumns(results).drop("_carried"))

    def _carries(self, steps: dict[str, WindowStep]) -> DataFrame:
        """Compute the carry values per group and slice, averaging fewer than two rows per slice.

        Only the last group of a slice can extend into the next, so all other groups are skipped.
        """
        boundary_rows = self.sliced
        if self.keys:
            last_groups = self.sliced.groupBy(_SLICE).agg(
                max_by(struct(*self.keys), _PLACE).alias("group")
            )
            boundary_rows = boundary_rows.join(
                broadcast(last_groups.select("group.*")), [*self.keys], "left_semi"
            )
        slice_aggregates = boundary_rows.groupBy(*self.keys, _SLICE).agg(
            *(step.of_slice().alias(name) for name, step in steps.items())
        )
        group_window = Window.partitionBy(*self.keys)
        carries = (
            step.carry(col(name), group_window).alias(name)
            for name, step in steps.items()
        )
        return slice_aggregates.select(
            *self.keys, _SLICE, struct(*carries).alias("_carried")
        )


def _preceding_frame(ordered_window: WindowSpec) -> WindowSpec:
    return ordered_window.rowsBetween(Window.unboundedPreceding, -1)
