"""Load recurring batches incrementally, with the same result as a single run over all of them.

A ledger maintains these tables in a ``TableStore``:

* ``orders``: the accepted, priced orders;
* ``quarantine``: the rejected rows with their rejection reasons;
* ``seen``: the row digests and order ids used to deduplicate later loads;
* ``control_totals``: one row per load, aggregated from its orders;
* ``releases``: the orders released from quarantine by a correction;
* the summaries, under their artifact names.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, min_by, struct

from ordermill.model import (
    DEFAULT_LAYOUT,
    DEFAULT_SETTINGS,
    ORDER_FIELDS,
    RowLayout,
    RunSettings,
)
from ordermill.operators.corrections import judge_corrections, latest_versions
from ordermill.operators.joins import lookup, anti_join, apply_bloom_filter
from ordermill.operators.pricing import price_orders
from ordermill.operators.reconcile import control_totals, require_reconciled
from ordermill.operators.summaries import SUMMARIES, refresh_summary
from ordermill.operators.validate import accepted_rows, get_first_seen_keys
from ordermill.plans.judging import validate_and_price
from ordermill.storage.scratch import materialize
from ordermill.storage.tables import Append, Change, Replace, Snapshot, TableStore

_RELEASE_COLUMNS = ("order_id", "rejected_rows", "first_reasons", "change_id")


@dataclass(frozen=True)
class Ledger:
    """Incrementally loaded order, quarantine and summary tables.

    Attributes:
        summaries: Which of the ``SUMMARIES`` to maintain. Choose them before the first load.
    """

    store: TableStore
    settings: RunSettings = DEFAULT_SETTINGS
    layout: RowLayout = DEFAULT_LAYOUT
    summaries: Collection[str] = tuple(SUMMARIES)

    def load(self, load_id: str, raw: DataFrame, batch: int = 0) -> bool:
        """Validate ``raw``, deduplicate it against all previous loads, and store the result.

        Only the narrow ``seen`` table and the summaries are read from previous loads. Idempotent:
        returns ``False`` and changes nothing if this load has already completed.
        """

        def plan_changes(snapshot: Snapshot) -> dict[str, Change]:
            result = validate_and_price(
                raw, self.settings, self.layout, snapshot.get("seen")
            )
            new_keys = get_first_seen_keys(result.rows, self.settings, raw, self.layout)
            return self._adding(snapshot, result.orders) | {
                "quarantine": Append(result.quarantine, dense=True),
                "seen": Append(new_keys, dense=True),
            }

        return self.store.load(load_id, plan_changes, batch, self._check_control_totals)

    def replay_quarantine(self, load_id: str, corrections: DataFrame) -> bool:
        """Release each held order that has a valid correction, using the latest version.

        An order id is held only if none of its rows was accepted, so no order is counted twice,
        and replaying the same corrections releases nothing new.
        """

        def plan_changes(snapshot: Snapshot) -> dict[str, Change]:
            valid = accepted_rows(judge_corrections(corrections, self.settings))
            latest = latest_versions(
                apply_bloom_filter(valid, snapshot.read("quarantine"), ["order_id"])
            )
            # Use a sort-merge join: the size of the quarantine's highly compressed files is not a
            # reliable basis for a broadcast.
            released = materialize(
                self._held(snapshot).join(latest.hint("merge"), "order_id")
            )
            ids = released.select("order_id")
            orders = price_orders(
                released.select(*ORDER_FIELDS), self.settings.revenue_statuses
            )
            flagged = lookup(
                snapshot.read("quarantine"),
                ids.withColumn("_released", lit(True)),
                ["order_id"],
                spread_by=self.layout.position,
            )
            remaining = flagged.filter(isnull("_released")).drop("_released")
            seen = snapshot.read("seen")
            return self._adding(
                snapshot, _add_missing_columns(snapshot.read("orders"), orders)
            ) | {
                "quarantine": Replace(remaining, dense=True),
                "releases": Append(released.select(*_RELEASE_COLUMNS)),
                "seen": Append(
                    _add_missing_columns(seen, anti_join(ids, seen, ["order_id"]))
                ),
            }

        return self.store.load(load_id, plan_changes, verify=self._check_control_totals)

    def holds(self) -> DataFrame:
        """Return all currently or previously held order ids, with revenue for the released ones."""
        snapshot = self.store.snapshot()
        order_columns = ("order_month", "gross_revenue", "sales_revenue")
        held = self._held(snapshot).withColumn("change_id", lit(None).cast("long"))
        releases = snapshot.get("releases") or held.limit(0)
        released = releases.join(
            snapshot.read("orders").select("order_id", *order_columns), "order_id"
        )
        return held.unionByName(released, allowMissingColumns=True).select(
            "order_id",
            "rejected_rows",
            "first_reasons",
            isnotnull("change_id").alias("released"),
            "change_id",
            *order_columns,
        )

    def audit(self) -> None:
        """Reconcile the stored summaries with a full scan of the stored orders."""
        snapshot = self.store.snapshot()
        self._reconcile(snapshot, control_totals(snapshot.read("orders")))

    def _adding(self, snapshot: Snapshot, orders: DataFrame) -> dict[str, Change]:
        changes: dict[str, Change] = {"orders": Append(orders, dense=True)}
        if self.summaries:
            changes["control_totals"] = Append(control_totals(orders))
        for spec in map(SUMMARIES.get, self.summaries):
            refreshed = refresh_summary(snapshot.get(spec.artifact), spec.keys, orders)
            changes[spec.artifact] = Replace(refreshed)
        return changes

    def _held(self, snapshot: Snapshot) -> DataFrame:
        # Positions may restart in each load, so sort by the duplicate flag first: only an id's
        # first row is not a duplicate.
        sort_key = struct(
            col("rejection_reasons").contains("duplicate"), *self.layout.position
        )
        quarantined = (
            snapshot.read("quarantine")
            .filter(isnotnull("order_id"))
            .groupBy("order_id")
            .agg(
                count("*").alias("rejected_rows"),
                min_by("rejection_reasons", sort_key).alias("first_reasons"),
            )
        )
        return anti_join(quarantined, snapshot.read("orders"), ["order_id"])

    def _check_control_totals(self, snapshot: Snapshot) -> None:
        self._reconcile(snapshot, snapshot.get("control_totals"))

    def _reconcile(self, snapshot: Snapshot, expected: DataFrame | None) -> None:
        if self.summaries:
            summaries = {
                name: snapshot.read(SUMMARIES[name].artifact) for name in self.summaries
            }
            require_reconciled(expected, summaries)


def _add_missing_columns(target: DataFrame, df: DataFrame) -> DataFrame:
    """Add any columns of ``target`` that are missing from ``df``, filled with nulls."""
    return target.limit(0).unionByName(df, allowMissingColumns=True)
