"""Reports based on the refund date, rather than the order date to which the summary attributes refunds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import week_start
from tillroll.functions.money import (
    cast_decimals_to_double,
    null_to_zero,
    revenue_columns,
    round_money,
)
from tillroll.operators.balance import repartition_by_size
from tillroll.plans.steps.customers import customer_cities
from tillroll.plans.steps.orders import deduplicate_orders, whole_orders
from tillroll.plans.steps.refunds import clean_refunds, join_refund_days
from tillroll.plans.steps.sales import (
    CUSTOMER_DAY,
    has_summary_keys,
    join_customer_cities,
    sum_columns,
)
from tillroll.schemas import SUMMARY_KEYS
from tillroll.sources.tables import read_sales_inputs, read_tables


def cash_summary(
    records: DataFrame, customers: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Return cash-basis revenue and refunds per date, city and channel. Undated refunds use the order date."""
    joined = join_refund_days(
        deduplicate_orders(records).filter(has_summary_keys()), clean_refunds(refunds)
    )
    zero = F.lit(0)
    sale = F.struct(
        F.col("order_date").alias("date"),
        F.when(F.col("is_first_row"), F.col("gross")).otherwise(zero).alias("gross"),
        zero.alias("refunds"),
    )
    refund = F.struct(
        F.coalesce("refund_date", "order_date").alias("date"),
        zero.alias("gross"),
        null_to_zero("refunds").alias("refunds"),
    )
    # Keep partitions small: most customers buy once in a day, so partial aggregation holds nearly all of a task's rows.
    entries = repartition_by_size(joined, "order_id").select(
        "customer_id", "channel", F.inline(F.array(sale, refund))
    )
    daily = entries.groupBy(*CUSTOMER_DAY).agg(*sum_columns("gross", "refunds"))
    with_cities = join_customer_cities(
        daily, customer_cities(customers), amounts=("gross", "refunds")
    )
    return with_cities.groupBy(*SUMMARY_KEYS).agg(
        *revenue_columns(F.sum("gross"), F.sum("refunds"))
    )


def lag_triangle(records: DataFrame, refunds: DataFrame) -> DataFrame:
    """Return refunds, cumulative refunds and weekly gross per order week and whole-week lag (-1 if before the order)."""
    valid_refunds = clean_refunds(refunds).dropna(subset=["amount", "refund_time"])
    joined = join_refund_days(
        whole_orders(records).dropna(subset="order_date"), valid_refunds
    )
    lag_days = F.datediff("refund_date", "order_date")
    lag_weeks = F.when(lag_days < 0, -1).otherwise(F.floor(lag_days / 7)).cast("int")
    totals = joined.groupBy(
        week_start(F.col("order_date")).alias("order_week"),
        lag_weeks.alias("lag_weeks"),
    ).agg(
        *sum_columns("refund_rows", "refunds"),
        F.sum(F.when(F.col("is_first_row"), F.col("gross"))).alias("gross")
    )
    week_window = Window.partitionBy("order_week")
    return totals.select(
        "order_week",
        "lag_weeks",
        "refund_rows",
        round_money("refunds").alias("refunds_eur"),
        round_money(F.sum("refunds").over(week_window.orderBy("lag_weeks"))).alias(
            "cumulative_refunds_eur"
        ),
        round_money(F.sum("gross").over(week_window)).alias("week_gross_eur"),
    ).dropna(subset="lag_weeks")


def daily_cash_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and refunds by transaction date, for bank reconciliation."""
    return cast_decimals_to_double(cash_summary(*read_sales_inputs(spark, data_dir)))


def refund_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each order week's refunds by lag, to show when its net revenue stabilizes."""
    return cast_decimals_to_double(
        lag_triangle(*read_tables(spark, data_dir, "order_records", "refund_records"))
    )
