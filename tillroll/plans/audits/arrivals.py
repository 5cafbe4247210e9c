"""Audits of payment status variants and late-arriving order records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_order_file_date, parse_date
from tillroll.functions.items import total_value, filter_valid_items
from tillroll.functions.money import cast_decimals_to_double, null_to_zero, round_money
from tillroll.plans.steps.orders import is_paid, earliest_copy_value, with_order_time
from tillroll.sources.tables import read_table


def status_spellings(records: DataFrame) -> DataFrame:
    """Count records and orders per raw status, with the count and value of orders that have no ``paid`` record."""
    per_status = (
        with_order_time(records)
        .withColumn(
            "value", F.when(~is_paid(), total_value(filter_valid_items(F.col("items"))))
        )
        .groupBy("order_id", "payment_status")
        .agg(
            F.count("*").alias("records"),
            earliest_copy_value(F.col("value")).alias("value"),
        )
    )
    # The window input has one row per order and status, regardless of the number of duplicates.
    is_never_paid = F.col("order_id").isNotNull() & ~F.bool_or(is_paid()).over(
        Window.partitionBy("order_id")
    )
    return (
        per_status.withColumn("is_lost", is_never_paid)
        .groupBy("payment_status")
        .agg(
            F.sum("records").alias("records"),
            F.count("order_id").alias("orders_count"),
            F.count_if("is_lost").alias("never_paid_orders"),
            round_money(
                null_to_zero(F.sum(F.when(F.col("is_lost"), F.col("value"))))
            ).alias("never_paid_eur"),
        )
    )


def arrival_lags(records: DataFrame) -> DataFrame:
    """Summarize the days from order date to file date, per order date: bucketed record counts, maximum and p99."""
    per_file = records.groupBy(
        parse_date(F.col("created_at")).alias("order_date"), "source_file"
    ).count()
    file_date = parse_order_file_date(F.col("source_file"))
    lags = per_file.withColumn("lag", F.datediff(file_date, "order_date")).dropna(
        subset="lag"
    )
    lag = F.col("lag")
    count = F.col("count")
    date_window = Window.partitionBy("order_date")
    reaches_p99 = (
        F.sum(count).over(date_window.orderBy(lag)) * 100
        >= F.sum(count).over(date_window) * 99
    )
    lag_buckets = {
        "early": lag < 0,
        "same_day": lag == 0,
        "next_day": lag == 1,
        "within_week": lag.between(2, 7),
        "later": lag > 7,
    }
    return (
        lags.withColumn("covers_99", reaches_p99)
        .groupBy("order_date")
        .agg(
            F.sum(count).alias("records"),
            *[
                F.sum(F.when(condition, count).otherwise(0)).alias(name)
                for name, condition in lag_buckets.items()
            ],
            F.max(lag).alias("max_lag_days"),
            F.min(F.when(F.col("covers_99"), lag)).alias("p99_lag_days"),
        )
    )


def payment_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report never-paid orders per status variant, to show the impact if a variant actually means paid."""
    return cast_decimals_to_double(
        status_spellings(read_table(spark, data_dir, "order_records"))
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag per order date, which indicates how long that date's metrics may still change."""
    return arrival_lags(read_table(spark, data_dir, "order_records"))
