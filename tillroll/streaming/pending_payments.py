"""Time-to-payment tracking for pending orders, which are excluded from reports until paid."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import SECONDS_PER_DAY, seconds_between
from tillroll.operators.balance import join_lookup
from tillroll.plans.steps.orders import is_paid, with_order_time
from tillroll.sinks.keyed import KeyedTable
from tillroll.sinks.store import Store
from tillroll.sources.tables import stream_table
from tillroll.streaming.runner import start_foreach_batch_query
from tillroll.workspace import materialize

PENDING_ORDERS_TABLE = "pending_orders"
# Keep all payment times, since a late-arriving pending record can move an order's pending_at before any of them.
PAYMENTS_TABLE = "payments"
LATEST_ORDER_TIME_KEY = "latest order time"
PAYMENT_DEADLINE_SECONDS = SECONDS_PER_DAY


def start_pending_payments(
    records: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that stores each ever-pending order's first pending time and first payment at or after it."""
    events = with_order_time(records).select("order_id", "payment_status", "order_time")
    return start_foreach_batch_query(
        events.dropna(subset=["order_id", "order_time"]),
        store,
        "pending_payments",
        _update_pending_payments,
        interval,
    )


def _update_pending_payments(store: Store, batch: DataFrame) -> None:
    events = materialize(batch)
    payments_table = KeyedTable(store, PAYMENTS_TABLE, ["order_id", "paid_at"])
    pending_table = KeyedTable(store, PENDING_ORDERS_TABLE, ["order_id"])
    new_payments = events.filter(is_paid()).select(
        "order_id", F.col("order_time").alias("paid_at")
    )
    new_pending = events.filter("payment_status = 'pending'").select(
        "order_id", F.col("order_time").alias("pending_at")
    )

    pending_times = pending_table.find(events, like=new_pending).unionByName(
        new_pending
    )
    pending_orders = materialize(
        pending_times.groupBy("order_id").agg(F.min("pending_at").alias("pending_at"))
    )
    payments = payments_table.find(pending_orders, like=new_payments).unionByName(
        new_payments
    )
    eligible_payments = join_lookup(payments, pending_orders, "order_id").filter(
        "paid_at >= pending_at"
    )
    first_payments = eligible_payments.groupBy("order_id").agg(
        F.min("paid_at").alias("paid_at")
    )
    pending_table.upsert(pending_orders.join(first_payments, "order_id", "left"))
    payments_table.upsert(new_payments.distinct())

    store.marks[LATEST_ORDER_TIME_KEY] = events.agg(
        F.greatest(F.max("order_time"), _get_latest_order_time(store)).cast("string")
    ).first()[0]


def _get_latest_order_time(store: Store) -> Column:
    return F.lit(store.marks.get(LATEST_ORDER_TIME_KEY)).cast("timestamp_ntz")


def get_payment_outcomes(store: Store) -> DataFrame:
    """Return the stored orders with an ``outcome``: ``paid_in_time``, ``paid_late``, ``overdue`` or ``waiting``.

    The latest order time seen is used as the current time. The outcome is computed at read time, so an order can
    become overdue without its row being rewritten.
    """
    wait_seconds = F.col("wait_seconds")
    outcome = (
        F.when(wait_seconds <= PAYMENT_DEADLINE_SECONDS, "paid_in_time")
        .when(wait_seconds.isNotNull(), "paid_late")
        .when(
            seconds_between(F.col("pending_at"), _get_latest_order_time(store))
            > PAYMENT_DEADLINE_SECONDS,
            "overdue",
        )
        .otherwise("waiting")
    )
    pending_orders = store.read(PENDING_ORDERS_TABLE)
    with_wait_seconds = pending_orders.withColumn(
        "wait_seconds", seconds_between(F.col("pending_at"), F.col("paid_at"))
    )
    return with_wait_seconds.withColumn("outcome", outcome)


def stream_pending_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the order stream and return the payment outcome of every order that was ever pending."""
    store = Store.for_job(spark, output_dir, "stream_pending_payments")
    start_pending_payments(
        stream_table(spark, data_dir, "order_records"), store
    ).awaitTermination()
    return get_payment_outcomes(store)
