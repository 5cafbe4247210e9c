"""Refund transformations. Signs are preserved, duplicate rows all count, and unparseable amounts count as zero.

Refunds are always pre-aggregated per order before the join, so an order with many refunds shuffles only
one row per input task. The joins use a sort-merge hint because deduplication leaves the orders partitioned
and sorted by id, so no extra shuffle is needed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import SECONDS_PER_DAY, parse_date, parse_time
from tillroll.functions.money import null_to_zero, to_amount
from tillroll.schemas import REFUND

REFUND_WINDOW_SECONDS = 30 * SECONDS_PER_DAY


def clean_refunds(refunds: DataFrame) -> DataFrame:
    """Parse each row into ``order_id``, a decimal ``amount`` and ``refund_time``. Unparseable values become null."""
    return refunds.select(
        "order_id",
        to_amount(F.col("amount")).alias("amount"),
        parse_time(F.col("created_at")).alias("refund_time"),
    )


def distinct_refunds(refunds: DataFrame) -> DataFrame:
    """Deduplicate raw rows, returning ``order_id``, ``amount``, ``refund_date`` and the row count as ``copies``."""
    return (
        refunds.groupBy(*REFUND.names)
        .count()
        .select(
            "order_id",
            to_amount(F.col("amount")).alias("amount"),
            parse_date(F.col("created_at")).alias("refund_date"),
            F.col("count").alias("copies"),
        )
    )


def refund_totals(refunds: DataFrame) -> DataFrame:
    """Return each order's exact refund total as ``refunds``."""
    refunds_with_id = clean_refunds(refunds).filter("order_id IS NOT NULL")
    return refunds_with_id.groupBy("order_id").agg(
        null_to_zero(F.sum("amount")).alias("refunds")
    )


def join_refunds(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Left join each order's ``refunds`` total, defaulting to zero."""
    totals = refund_totals(refunds).hint("merge")
    return orders.join(totals, "order_id", "left").withColumn(
        "refunds", null_to_zero("refunds")
    )


def join_refund_days(orders: DataFrame, cleaned_refunds: DataFrame) -> DataFrame:
    """Return one row per order and ``refund_date``, with that day's ``refund_rows`` and ``refunds``.

    An order without refunds has a single row with nulls in these columns. ``is_first_row`` flags one row per
    order, so order-level amounts can be aggregated in the same pass without double counting.
    """
    daily_refunds = (
        cleaned_refunds.filter("order_id IS NOT NULL")
        .groupBy("order_id", F.col("refund_time").cast("date").alias("refund_date"))
        .agg(
            F.count("*").alias("refund_rows"),
            null_to_zero(F.sum("amount")).alias("refunds"),
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("order_id").orderBy("refund_date")
    )
    return orders.join(daily_refunds.hint("merge"), "order_id", "left").withColumn(
        "is_first_row", row_number == 1
    )
