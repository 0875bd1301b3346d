"""Queries that load the feed and corrections into stored tables and read back the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.analytics.revenue import compare_months
from ordermill.operators.pricing import price_orders
from ordermill.operators.summaries import diff_summaries
from ordermill.plans.correction_intake import load_status_periods
from ordermill.plans.ledger import Ledger
from ordermill.plans.order_book import OrderBook
from ordermill.sources.warehouse import FEED_LAYOUT, Warehouse
from ordermill.storage.scratch import scratch_folder
from ordermill.storage.tables import Snapshot, TableStore
from ordermill.streaming.loading import split_into_ranges


def append_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's accepted orders to the history and return the resulting order book."""
    warehouse = Warehouse(spark, data_dir)
    book = OrderBook(new_store(spark))
    book.open(warehouse.table("order_history"))
    book.add_feed("feed", warehouse.feed(), FEED_LAYOUT)
    return book.store.read("orders")


def upsert_order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the corrections into the history and return the order book with merge outcomes."""
    book = OrderBook(new_store(spark))
    _apply_history_corrections(book, Warehouse(spark, data_dir))
    return book.merge_results()


def refresh_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose stored metrics changed after merging the corrections."""
    book = OrderBook(new_store(spark), summaries=["customer"])
    snapshots = _apply_history_corrections(book, Warehouse(spark, data_dir))
    return diff_summaries(
        *(snapshot.read("customer_summary") for snapshot in snapshots), ["customer_id"]
    )


def restate_order_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month before and after the corrections and flag rewritten partitions."""
    before, after = _apply_history_corrections(
        OrderBook(new_store(spark)), Warehouse(spark, data_dir)
    )
    months = compare_months(
        price_orders(before.read("orders")), price_orders(after.read("orders"))
    )
    rewritten_months = after.periods_changed_since(before, "orders")
    return months.withColumn("restated", col("order_month").isin(rewritten_months))


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's quarantined orders and whether a correction released each one."""
    warehouse = Warehouse(spark, data_dir)
    ledger = Ledger(new_store(spark), layout=FEED_LAYOUT, summaries=())
    ledger.load("feed", warehouse.feed())
    ledger.replay_quarantine("corrections", warehouse.corrections())
    return ledger.holds()


def order_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status history of each corrected order incrementally in two batches."""
    store = new_store(spark)
    corrections = Warehouse(spark, data_dir).corrections()
    for batch_index, batch_df in enumerate(
        split_into_ranges(corrections, "change_id", 2)
    ):
        load_status_periods(store, f"corrections-{batch_index}", batch_df)
    return store.read("status_periods")


def new_store(spark: SparkSession) -> TableStore:
    """Create an empty table store in a new scratch folder."""
    return TableStore(spark, str(scratch_folder(spark, "store")))


def _apply_history_corrections(
    book: OrderBook, warehouse: Warehouse
) -> tuple[Snapshot, Snapshot]:
    book.open(warehouse.table("order_history"))
    before = book.store.snapshot()
    book.apply_corrections("corrections", warehouse.corrections())
    return before, book.store.snapshot()
