"""Incrementally merge deliveries of order records into the stored order table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators.balance import join_lookup
from tillroll.plans.incremental.loaded_files import claim_new_files
from tillroll.plans.sales.order_table import ORDER_TABLE, order_table
from tillroll.plans.steps.orders import (
    keep_first_order,
    candidates_with_totals,
    with_order_date,
)
from tillroll.schemas import RECORD_KEY
from tillroll.session import run_concurrently
from tillroll.sinks.keyed import KeyedTable
from tillroll.sinks.store import Store
from tillroll.sources.tables import read_tables
from tillroll.workspace import materialize

# Deduplication state: the earliest record seen for each order. Includes records that produced no output row,
# since they still take precedence over later duplicates.
FIRST_COPIES = "first_copies"

_COPY_COLUMNS = (
    "order_id",
    "customer_id",
    "channel",
    "created_at",
    "order_time",
    *RECORD_KEY,
    "item_pos",
    "items_sold",
    "gross",
)


def apply_order_delivery(
    store: Store, delivery_id: int, records: DataFrame, customers: DataFrame
) -> None:
    """Insert, update or delete the orders whose earliest record so far is in this delivery.

    Only those orders are written. Files already loaded by any delivery are skipped.
    """
    dedup_state, orders = (
        KeyedTable(store, name, ["order_id"]) for name in (FIRST_COPIES, ORDER_TABLE)
    )
    with store.release():
        new_records = claim_new_files(store, ORDER_TABLE, records)
        if orders.exists and new_records.isEmpty():
            return
        incoming = materialize(
            keep_first_order(candidates_with_totals(new_records).select(*_COPY_COLUMNS))
        )
        upserts, superseded_ids = incoming, None
        if dedup_state.exists:
            upserts, superseded_ids = _resolve_copy_conflicts(
                incoming, dedup_state.find(incoming, mostly_new=True)
            )
        rows = order_table(with_order_date(upserts), customers).withColumn(
            "delivery", F.lit(delivery_id)
        )
        run_concurrently(
            store.spark,
            lambda: dedup_state.upsert(upserts),
            lambda: orders.upsert(rows, removed=superseded_ids),
        )


def _resolve_copy_conflicts(
    incoming: DataFrame, stored: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the incoming records that survive deduplication, and the ids of the stored records they supersede.

    Only orders present on both sides are compared, which avoids shuffling the bulk of a delivery.
    """
    duplicates = join_lookup(
        incoming, materialize(stored.select("order_id")), "order_id", "left_semi"
    )
    candidates = stored.withColumn("is_new", F.lit(False)).unionByName(
        duplicates.withColumn("is_new", F.lit(True))
    )
    earliest = materialize(keep_first_order(candidates).select("order_id", "is_new"))
    unchanged_ids, superseded_ids = (
        earliest.filter(cond).select("order_id") for cond in ("NOT is_new", "is_new")
    )
    return join_lookup(incoming, unchanged_ids, "order_id", "left_anti"), superseded_ids


def split_deliveries(records: DataFrame, boundaries: Sequence[str]) -> list[DataFrame]:
    """Split records into consecutive deliveries. Each boundary is the first file name of the next delivery."""
    deliveries = []
    for boundary in sorted(boundaries):
        deliveries.append(records.filter(F.col("source_file") < boundary))
        records = records.filter(F.col("source_file") >= boundary)
    return [*deliveries, records]


def orders_clean_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boundaries: Sequence[str] = ("orders_2025-05", "orders_2025-06"),
) -> DataFrame:
    """Build the order table incrementally and return it with each order's source ``delivery``."""
    records, customers = read_tables(
        spark, data_dir, "order_records", "customer_records"
    )
    store = Store.for_job(spark, output_dir, "orders_clean_incremental_upsert")
    for delivery_id, delivery_records in enumerate(
        split_deliveries(records, boundaries), start=1
    ):
        apply_order_delivery(store, delivery_id, delivery_records, customers)
    return cast_decimals_to_double(store.read(ORDER_TABLE))
