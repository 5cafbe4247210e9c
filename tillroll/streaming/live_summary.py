"""Incremental updates to the daily summary from order and refund streams, using the sales ledger."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import cast_decimals_to_double
from tillroll.plans.incremental.ledger import SalesLedger, sales_events
from tillroll.plans.sales.summary import SUMMARY_TABLE
from tillroll.schemas import SUMMARY_KEYS
from tillroll.sinks.keyed import KeyedTable
from tillroll.sinks.store import Store
from tillroll.sources.tables import read_table, stream_table
from tillroll.streaming.runner import start_foreach_batch_query


def start_live_summary(
    records: DataFrame,
    refunds: DataFrame,
    customers: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains ``daily_city_sales`` from streams of order records and refunds.

    If the query is resumed with different ``customers``, the summary is first recomputed against them.
    """
    ledger = SalesLedger(store)
    if ledger.exists and not ledger.has_customers(customers):
        with store.release():
            _upsert_summary_changes(store, ledger.replace_customers(customers))
    process_batch = partial(_update_summary, customers=customers)
    return start_foreach_batch_query(
        sales_events(records, refunds), store, "live_summary", process_batch, interval
    )


def _update_summary(store: Store, batch: DataFrame, customers: DataFrame) -> None:
    ledger = SalesLedger(store)
    _upsert_summary_changes(
        store, ledger.book(batch) if ledger.exists else ledger.open(batch, customers)
    )


def _upsert_summary_changes(store: Store, changes: DataFrame) -> None:
    updates = changes.filter("new IS NOT NULL").select(*SUMMARY_KEYS, "new.*")
    KeyedTable(store, SUMMARY_TABLE, SUMMARY_KEYS).upsert(
        updates, removed=changes.filter("new IS NULL")
    )


def stream_daily_city_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the order and refund streams and return the stored daily summary."""
    store = Store.for_job(spark, output_dir, "stream_daily_city_sales")
    streams = [
        stream_table(spark, data_dir, name)
        for name in ("order_records", "refund_records")
    ]
    start_live_summary(
        *streams, read_table(spark, data_dir, "customer_records"), store
    ).awaitTermination()
    return cast_decimals_to_double(store.read(SUMMARY_TABLE))
