"""Matching a stream of refunds to a stream of paid orders, regardless of arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import seconds_between
from tillroll.functions.money import cast_decimals_to_double, null_to_zero
from tillroll.operators.balance import join_lookup
from tillroll.operators.lines import filter_status
from tillroll.plans.steps.orders import with_order_time
from tillroll.plans.steps.refunds import REFUND_WINDOW_SECONDS, clean_refunds
from tillroll.sinks.keyed import KeyedTable
from tillroll.sinks.store import Store
from tillroll.sources.tables import stream_table
from tillroll.streaming.runner import start_foreach_batch_query
from tillroll.workspace import materialize

PAID_ORDERS_TABLE = "paid_orders"
MATCHED_REFUNDS_TABLE = "matched_refunds"


def start_refund_matching(
    records: DataFrame, refunds: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that stores each refund with its order time and an ``outcome``.

    Both are updated when an order record with an earlier timestamp arrives.
    """
    orders = (
        with_order_time(filter_status(records))
        .dropna(subset="order_id")
        .select("order_id", "order_time")
    )
    refund_rows = clean_refunds(refunds).select(
        "order_id", null_to_zero("amount").alias("amount_eur"), "refund_time"
    )
    events = orders.withColumn("is_order", F.lit(True)).unionByName(
        refund_rows.withColumn("is_order", F.lit(False)), allowMissingColumns=True
    )
    return start_foreach_batch_query(
        events, store, "refund_matching", _match_refunds, interval
    )


def _match_refunds(store: Store, batch: DataFrame) -> None:
    events = materialize(batch)
    orders_table, refunds_table = (
        KeyedTable(store, name, ["order_id"])
        for name in (PAID_ORDERS_TABLE, MATCHED_REFUNDS_TABLE)
    )
    new_orders = events.filter("is_order").select("order_id", "order_time")
    order_times = orders_table.find(events, like=new_orders).unionByName(new_orders)
    orders = materialize(
        order_times.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    )
    orders_table.upsert(orders)

    new_refunds = events.filter("NOT is_order").select(
        "order_id", "amount_eur", "refund_time"
    )
    refunds = refunds_table.find(events, like=new_refunds).unionByName(new_refunds)
    matched = join_lookup(
        refunds, orders.withColumn("is_paid", F.lit(True)), "order_id", "left"
    )
    refunds_table.upsert(
        matched.withColumn("outcome", _classify_refund()).drop("is_paid")
    )


def _classify_refund() -> Column:
    delay = seconds_between(F.col("order_time"), F.col("refund_time"))
    return (
        F.when(F.isnull("is_paid"), "no_paid_order")
        .when(delay.isNull(), "undated")
        .when(delay < 0, "before_order")
        .when(delay <= REFUND_WINDOW_SECONDS, "in_window")
        .otherwise("after_window")
    )


def stream_refund_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match streamed refunds to paid orders, flagging those unmatched, before the order or past the refund window."""
    store = Store.for_job(spark, output_dir, "stream_refund_matching")
    streams = [
        stream_table(spark, data_dir, name)
        for name in ("order_records", "refund_records")
    ]
    start_refund_matching(*streams, store).awaitTermination()
    return cast_decimals_to_double(store.read(MATCHED_REFUNDS_TABLE))
