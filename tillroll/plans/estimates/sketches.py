"""Approximate distinct customer counts, order value percentiles and heavy hitters using mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start, week_start
from tillroll.functions.money import round_money
from tillroll.plans.steps.orders import deduplicate_orders, whole_orders
from tillroll.plans.steps.sales import city_orders, sum_columns
from tillroll.sinks.store import Store
from tillroll.sources.tables import read_table, read_tables

SKETCH_TABLE = "daily_customer_sketches"

# 2^14 registers give a standard error of 0.8% and use at most 16 KiB.
HLL_LOG_SIZE = 14
# The relative rank error of a percentile is at most 1 / accuracy.
PERCENTILE_ACCURACY = 2_000
PERCENTILES = {"p50_eur": 0.5, "p90_eur": 0.9, "p99_eur": 0.99}
# Enough counters to keep the count error below 0.025% of all occurrences.
TRACKED_KEYS = 10_000
HOT_KEY_SHARE = 0.0045
_MERGE_GROUPS = 256


def daily_customer_sketches(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the exact ``sale_rows`` count and a HyperLogLog ``sketch`` of customer ids per date and city."""
    return (
        city_orders(deduplicate_orders(records), customers)
        .groupBy("date", "city")
        .agg(
            F.sum(F.col("orders_count") * F.col("listed")).alias("sale_rows"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), HLL_LOG_SIZE).alias("sketch"),
        )
    )


def unique_customers_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches by day, week and month, per city and across all cities (null ``city``)."""
    day = F.col("date")
    start_dates = F.create_map(
        F.lit("day"),
        day,
        F.lit("week"),
        week_start(day),
        F.lit("month"),
        month_start(day),
    )
    periods = sketches.select(
        F.explode(start_dates).alias("grain", "period_start"),
        "city",
        "sale_rows",
        "sketch",
    )
    period_keys = ["grain", "period_start"]
    return periods.groupingSets(
        [[*period_keys, "city"], period_keys], *period_keys, "city"
    ).agg(
        *sum_columns("sale_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"),
    )


def order_value_percentiles(records: DataFrame) -> DataFrame:
    """Compute the exact count and approximate value percentiles of dated whole orders per month and channel."""
    order_value = round_money("gross").cast("double")
    estimates = F.percentile_approx(
        order_value, list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        whole_orders(records)
        .dropna(subset="order_date")
        .groupBy(month_start(F.col("order_date")).alias("month"), "channel")
        .agg(
            F.count("*").alias("orders_count"),
            *[estimates[i].alias(name) for i, name in enumerate(PERCENTILES)],
        )
    )


def find_heavy_hitters(records: DataFrame) -> DataFrame:
    """Return customers and SKUs whose estimated frequency within their key type is at least ``HOT_KEY_SHARE``.

    Given the sketch's error bound, this includes every key at or above 0.5% and none below 0.4%. Only fixed-size
    frequent-item sketches are shuffled, and they are merged in two stages so that no task receives them all.
    """
    keys_by_kind = F.create_map(
        F.lit("customer"), F.array("customer_id"), F.lit("sku"), F.col("items.sku")
    )
    occurrences = (
        records.select(F.explode(keys_by_kind).alias("key_kind", "keys"))
        .select("key_kind", F.explode("keys").alias("key"))
        .dropna(subset="key")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
    )
    partial_sketches = occurrences.groupBy("key_kind", "merge_group").agg(
        F.expr(f"approx_top_k_accumulate(key, {TRACKED_KEYS})").alias("sketch"),
        F.count("*").alias("total"),
    )
    max_hot_keys = int(2 / HOT_KEY_SHARE)
    top_keys = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_KEYS}), {max_hot_keys})"
    )
    return (
        partial_sketches.groupBy("key_kind")
        .agg(top_keys.alias("leaders"), *sum_columns("total"))
        .select(
            "key_kind", F.inline("leaders").alias("key_value", "approx_count"), "total"
        )
        .filter(F.col("approx_count") >= F.col("total") * HOT_KEY_SHARE)
    )


def approx_unique_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily customer sketches and use them to estimate distinct customers per day, week and month."""
    sketches = daily_customer_sketches(
        *read_tables(spark, data_dir, "order_records", "customer_records")
    )
    store = Store.for_job(spark, output_dir, "approx_unique_customers")
    return unique_customers_by_period(store.replace(SKETCH_TABLE, sketches))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order values by month and channel."""
    return order_value_percentiles(read_table(spark, data_dir, "order_records"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer ids and SKUs frequent enough to cause data skew, in one pass with fixed memory."""
    return find_heavy_hitters(read_table(spark, data_dir, "order_records"))
