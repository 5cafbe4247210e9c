"""Streaming deduplication of order records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import cast_decimals_to_double, round_money
from tillroll.plans.steps.orders import earliest_copy_value, candidates_with_totals
from tillroll.schemas import RECORD_KEY
from tillroll.settings import WHOLE_ORDER_RULES
from tillroll.sinks.keyed import KeyedTable
from tillroll.sinks.store import Store
from tillroll.sources.tables import stream_table
from tillroll.streaming.runner import start_foreach_batch_query
from tillroll.workspace import materialize

DEDUPLICATED_ORDERS_TABLE = "deduplicated_orders"

_DETAIL_COLUMNS = (
    "customer_id",
    "channel",
    "created_at",
    *RECORD_KEY,
    "items_sold",
    "gross_revenue_eur",
    "order_time",
)


def start_order_deduplication(
    records: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that keeps each order's earliest record, with all its valid lines, and counts its ``copies``.

    Spark's built-in streaming deduplication keeps the first record to arrive. Here, a late-arriving duplicate
    replaces the stored record if it sorts earlier.
    """
    candidates = candidates_with_totals(records, WHOLE_ORDER_RULES).withColumn(
        "gross_revenue_eur", round_money("gross")
    )
    orders = candidates.select(
        "order_id", *_DETAIL_COLUMNS, F.lit(1).cast("bigint").alias("copies")
    )
    return start_foreach_batch_query(
        orders, store, "first_copies", _upsert_orders, interval
    )


def _upsert_orders(store: Store, batch: DataFrame) -> None:
    orders_table = KeyedTable(store, DEDUPLICATED_ORDERS_TABLE, ["order_id"])
    updates = _deduplicate_orders(batch)
    if orders_table.exists:
        updates = materialize(updates)
        updates = _deduplicate_orders(orders_table.find(updates).unionByName(updates))
    orders_table.upsert(updates)


def _deduplicate_orders(orders: DataFrame) -> DataFrame:
    earliest_record = earliest_copy_value(F.struct(*_DETAIL_COLUMNS)).alias("first")
    copy_count = F.sum("copies").alias("copies")
    return (
        orders.groupBy("order_id")
        .agg(earliest_record, copy_count)
        .select("order_id", "first.*", "copies")
    )


def stream_first_order_copy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the order stream and return the stored table, with one row per order."""
    store = Store.for_job(spark, output_dir, "stream_first_order_copy")
    start_order_deduplication(
        stream_table(spark, data_dir, "order_records"), store
    ).awaitTermination()
    return cast_decimals_to_double(
        store.read(DEDUPLICATED_ORDERS_TABLE).drop("order_time")
    )
