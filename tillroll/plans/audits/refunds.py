"""Audits for over-refunded orders and refunds excluded from the summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.items import count_items, filter_valid_items
from tillroll.functions.money import (
    cast_decimals_to_double,
    net_revenue,
    null_to_zero,
    round_money,
)
from tillroll.plans.steps.customers import customer_row_counts
from tillroll.plans.steps.orders import (
    is_paid,
    earliest_copy_value,
    whole_orders,
    with_order_time,
)
from tillroll.plans.steps.refunds import distinct_refunds
from tillroll.plans.steps.sales import sum_columns
from tillroll.sources.tables import read_sales_inputs, read_tables

_COUNT_COLUMNS = (
    "refund_rows",
    "repeated_rows",
    "unreadable_amounts",
    "positive_amounts",
)


def reconcile_refunds(
    records: DataFrame, customers: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Count and sum the refund rows per month and ``outcome``.

    The outcome is ``no_order_id``, ``unknown_order``, ``dropped_order`` (the order does not qualify as a sale) or
    ``counted``. Rows are pre-aggregated per order before the first join and per customer before the second.
    """
    copies, amount = F.col("copies"), F.col("amount")
    per_order = (
        distinct_refunds(refunds)
        .groupBy("order_id", month_start(F.col("refund_date")).alias("refund_month"))
        .agg(
            F.sum(copies).alias("refund_rows"),
            F.sum(copies - 1).alias("repeated_rows"),
            F.sum(F.when(amount.isNull(), copies).otherwise(0)).alias(
                "unreadable_amounts"
            ),
            F.sum(F.when(amount > 0, copies).otherwise(0)).alias("positive_amounts"),
            F.sum(null_to_zero(amount) * copies).alias("amount"),
        )
    )
    unmatched_reason = F.when(F.isnull("order_id"), "no_order_id").when(
        F.isnull("is_known"), "unknown_order"
    )
    per_customer = (
        per_order.join(_order_customers(records), "order_id", "left")
        .groupBy("refund_month", unmatched_reason.alias("unmatched"), "customer_id")
        .agg(*sum_columns(*_COUNT_COLUMNS, "amount"))
    )
    outcome = F.coalesce(
        "unmatched",
        F.when(F.col("reported_rows") > 0, "counted").otherwise("dropped_order"),
    )
    return (
        per_customer.join(customer_row_counts(customers), "customer_id", "left")
        .groupBy("refund_month", outcome.alias("outcome"))
        .agg(
            *sum_columns(*_COUNT_COLUMNS),
            round_money(F.sum("amount")).alias("amount_eur")
        )
    )


def _order_customers(records: DataFrame) -> DataFrame:
    """Map every order id, regardless of status, to the customer of its deduplicated record.

    The customer is null unless that record exists and has both a date and a channel.
    """
    is_candidate = is_paid() & (count_items(filter_valid_items(F.col("items"))) > 0)
    buyer = F.when(
        F.col("channel").isNotNull() & F.col("order_time").isNotNull(),
        F.col("customer_id"),
    )
    return (
        with_order_time(records.filter("order_id IS NOT NULL"))
        .withColumns({"is_candidate": is_candidate, "buyer": buyer})
        .groupBy("order_id")
        .agg(
            earliest_copy_value(F.col("buyer"), among=F.col("is_candidate")).alias(
                "customer_id"
            )
        )
        .withColumn("is_known", F.lit(True))
    )


def find_over_refunded_orders(records: DataFrame, refunds: DataFrame) -> DataFrame:
    """Return whole orders with negative net revenue, flagging those explained by duplicate refund rows."""
    per_order = (
        distinct_refunds(refunds.filter("order_id IS NOT NULL"))
        .groupBy("order_id")
        .agg(
            F.sum(F.col("amount") * F.col("copies")).alias("refunds"),
            F.sum("amount").alias("refunds_once"),
            F.sum("copies").alias("refund_rows"),
        )
    )
    gross = F.col("gross")
    refunded_orders = whole_orders(records).join(
        per_order.filter(round_money("refunds") < 0), "order_id"
    )
    return refunded_orders.select(
        "order_id",
        "customer_id",
        round_money(gross).alias("gross_eur"),
        round_money("refunds").alias("refunds_eur"),
        net_revenue(gross, F.col("refunds")).alias("net_eur"),
        "refund_rows",
        (net_revenue(gross, F.col("refunds_once")) >= 0).alias("explained_by_repeats"),
    ).filter("net_eur < 0")


def refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all refund rows by month, as either counted in the summary or excluded with a reason."""
    return cast_decimals_to_double(
        reconcile_refunds(*read_sales_inputs(spark, data_dir))
    )


def over_refunded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose refunds exceed their gross revenue."""
    return cast_decimals_to_double(
        find_over_refunded_orders(
            *read_tables(spark, data_dir, "order_records", "refund_records")
        )
    )
