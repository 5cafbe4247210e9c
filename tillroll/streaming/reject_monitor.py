"""Hourly monitoring of paid orders for spikes in negative-price lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.items import (
    count_items,
    filter_rejected_items,
    total_value,
    filter_valid_items,
)
from tillroll.functions.money import cast_decimals_to_double, round_money
from tillroll.operators.dedup import keep_first_row
from tillroll.operators.lines import filter_status
from tillroll.plans.steps.orders import with_order_time
from tillroll.sinks.partitions import AffectedPartitions, partition_by_month
from tillroll.sinks.store import Store
from tillroll.sources.tables import stream_table
from tillroll.streaming.runner import start_foreach_batch_query
from tillroll.workspace import materialize

HOURLY_INTAKE_TABLE = "hourly_intake"
ALERT_MIN_LINES = 2
ALERT_THRESHOLD_PERCENT = 5


def hourly_intake(records: DataFrame) -> DataFrame:
    """Aggregate paid, timestamped records by hour and channel: counts, valid gross revenue and an ``alert`` flag."""
    items = F.col("items")
    rejected_count = F.col("rejected_lines")
    hourly_metrics = (
        with_order_time(filter_status(records))
        .groupBy(F.window("order_time", "1 hour"), "channel")
        .agg(
            F.count("*").alias("paid_records"),
            F.sum(count_items(items)).alias("line_count"),
            F.sum(count_items(filter_rejected_items(items))).alias("rejected_lines"),
            round_money(F.sum(total_value(filter_valid_items(items)))).alias(
                "valid_gross_eur"
            ),
        )
    )
    alert = (rejected_count >= ALERT_MIN_LINES) & (
        rejected_count * 100 > F.col("line_count") * ALERT_THRESHOLD_PERCENT
    )
    return hourly_metrics.select(
        F.col("window.start").alias("hour_start"), "*", alert.alias("alert")
    ).drop("window")


def start_reject_monitor(
    records: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts hourly metrics. Spark's state store holds one small row per hour and channel."""
    return start_foreach_batch_query(
        hourly_intake(records),
        store,
        "reject_monitor",
        _upsert_hourly_intake,
        interval,
        output_mode="update",
    )


def _upsert_hourly_intake(store: Store, batch: DataFrame) -> None:
    updates = materialize(batch)
    partitions = AffectedPartitions(store, updates, partition_by_month("hour_start"))
    versions = partitions.with_stored(HOURLY_INTAKE_TABLE, updates)
    # An hour's record count only increases, so the version with the highest count is the latest.
    partitions.replace(
        HOURLY_INTAKE_TABLE,
        keep_first_row(versions, ["hour_start", "channel"], [F.desc("paid_records")]),
    )


def stream_hourly_reject_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return hourly metrics for paid orders, flagging hours with a high reject rate."""
    store = Store.for_job(spark, output_dir, "stream_hourly_reject_monitor")
    start_reject_monitor(
        stream_table(spark, data_dir, "order_records"), store
    ).awaitTermination()
    return cast_decimals_to_double(store.read(HOURLY_INTAKE_TABLE))
