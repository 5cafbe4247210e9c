"""Audits of duplicate order ids, duplicate customer ids, and baskets resubmitted under a new order id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import seconds_between
from tillroll.functions.items import filter_valid_items
from tillroll.functions.money import (
    price_to_decimal,
    cast_decimals_to_double,
    null_to_zero,
    round_money,
)
from tillroll.operators.balance import join_lookup
from tillroll.operators.ordered import adjacent_rows
from tillroll.plans.sales.order_table import has_order_keys
from tillroll.plans.steps.customers import clean_customers, require_unique_customers
from tillroll.plans.steps.orders import customer_orders, deduplicate_orders
from tillroll.plans.steps.sales import sum_columns
from tillroll.sources.tables import read_table, read_tables

DOUBLE_ORDER_WINDOW_SECONDS = 300

_DIFFERS_FLAGS = {
    "customer_id": "customer_differs",
    "channel": "channel_differs",
    "created_at": "time_differs",
    "payment_status": "status_differs",
    "items": "items_differ",
}


def order_conflicts(records: DataFrame) -> DataFrame:
    """Count the ``copies`` and distinct ``versions`` of each duplicate order id, and flag conflicting fields."""
    records_with_id = records.filter("order_id IS NOT NULL")
    duplicate_ids = (
        records_with_id.groupBy("order_id")
        .count()
        .filter("count > 1")
        .select("order_id")
    )
    versions = (
        join_lookup(records_with_id, duplicate_ids, "order_id", "left_semi")
        .groupBy("order_id", *_DIFFERS_FLAGS)
        .agg(
            F.count("*").alias("copies"),
            F.min("source_file").alias("first"),
            F.max("source_file").alias("last"),
        )
    )
    # Wrap values in a struct so min and max include nulls; the two then differ if and only if the values do.
    flags = [
        (F.min(F.struct(name)) != F.max(F.struct(name))).alias(flag)
        for name, flag in _DIFFERS_FLAGS.items()
    ]
    return versions.groupBy("order_id").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("first").alias("first_file"),
        F.max("last").alias("last_file"),
        *flags,
    )


def find_duplicate_customers(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the row counts, order count and overcounted gross revenue for each duplicate customer id."""
    duplicates = (
        clean_customers(customers)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "city")
        .agg(
            F.count("*").alias("listed_rows"),
            F.count_if("is_active").alias("active_rows"),
        )
        .groupBy("customer_id")
        .agg(
            *sum_columns("listed_rows", "active_rows"), F.count("city").alias("cities")
        )
        .filter("listed_rows > 1")
    )
    orders = deduplicate_orders(records).filter(has_order_keys())
    customer_totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"), *sum_columns("gross")
    )
    excess_gross = null_to_zero("gross") * F.greatest(
        F.col("active_rows") - 1, F.lit(0)
    )
    return duplicates.join(customer_totals, "customer_id", "left").select(
        *duplicates.columns,
        null_to_zero("orders").alias("orders_count"),
        round_money(excess_gross).alias("excess_gross_eur"),
    )


def find_double_orders(
    records: DataFrame, within_seconds: int = DOUBLE_ORDER_WINDOW_SECONDS
) -> DataFrame:
    """Return the orders placed at most ``within_seconds`` after an order with the same customer and basket.

    Orders are sorted globally rather than per customer and basket, so even a large number of identical guest
    orders is distributed across tasks. Each order is compared only with the preceding one.
    """
    with_basket = records.withColumn(
        "basket", _basket_digest(filter_valid_items(F.col("items")))
    )
    orders = customer_orders(with_basket).select(
        "customer_id", "basket", "order_time", "order_id", "gross"
    )

    def get_gap_seconds(previous: Column, current: Column) -> Column:
        return seconds_between(previous["order_time"], current["order_time"])

    def is_duplicate(previous: Column, current: Column) -> Column:
        keys_match = (previous["customer_id"] == current["customer_id"]) & (
            previous["basket"] == current["basket"]
        )
        return keys_match & (get_gap_seconds(previous, current) <= within_seconds)

    return adjacent_rows(
        orders, ["basket", "customer_id", "order_time", "order_id"], is_duplicate
    ).select(
        "current.order_id",
        F.col("previous.order_id").alias("previous_order_id"),
        "current.customer_id",
        get_gap_seconds(F.col("previous"), F.col("current")).alias("gap_seconds"),
        round_money("current.gross").alias("gross_eur"),
    )


def _basket_digest(items: Column) -> Column:
    """Return an order-independent SHA-256 hash of the items, to avoid shuffling the full array."""
    normalized = F.transform(
        items,
        lambda item: item.withField("unit_price", price_to_decimal(item["unit_price"])),
    )
    return F.unhex(F.sha2(F.to_json(F.sort_array(normalized)), 256))


def duplicate_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicts for each duplicate order id, showing whether it matters which record deduplication keeps."""
    return order_conflicts(read_table(spark, data_dir, "order_records"))


def duplicate_customer_check(
    spark: SparkSession, data_dir: str, fail_on_repeats: bool = False
) -> DataFrame:
    """Report gross revenue overcounted due to duplicate customers. With ``fail_on_repeats``, raise if any exist."""
    records, customers = read_tables(
        spark, data_dir, "order_records", "customer_records"
    )
    if fail_on_repeats:
        require_unique_customers(customers)
    return cast_decimals_to_double(find_duplicate_customers(records, customers))


def suspected_double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely duplicate checkouts, submitted minutes apart under different order ids."""
    return cast_decimals_to_double(
        find_double_orders(read_table(spark, data_dir, "order_records"))
    )
