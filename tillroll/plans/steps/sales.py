"""Sales aggregations: deduplicated orders with a date and channel, attributed to their customer's cities.

Orders are pre-aggregated by customer, date and channel *before* the customer join to avoid skew. Even a guest
account with a third of all orders is reduced map-side to one row per day and channel, so the join has no
hot key. This also makes each group's row count equal to its distinct customer count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import revenue_columns
from tillroll.plans.steps.customers import customer_cities
from tillroll.plans.steps.refunds import join_refunds
from tillroll.schemas import SUMMARY_KEYS
from tillroll.settings import DEFAULT_RULES, Rules

CUSTOMER_DAY = ("customer_id", "date", "channel")
AMOUNTS = ("items_sold", "gross", "refunds")


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def has_summary_keys(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a predicate that checks for the order-level keys required by the summary."""
    has_date_and_channel = (
        F.col("order_date").isNotNull() & F.col("channel").isNotNull()
    )
    return F.col("customer_id").isNotNull() & (
        has_date_and_channel | F.lit(not rules.drop_null_keys)
    )


def customer_days(
    orders: DataFrame,
    amounts: Sequence[str] = AMOUNTS,
    by: Sequence[str] = (),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute ``orders_count`` and sum ``amounts`` per customer, ``date``, channel and any extra ``by`` keys."""
    valid_orders = orders.filter(has_summary_keys(rules)).withColumnRenamed(
        "order_date", "date"
    )
    return valid_orders.groupBy(*CUSTOMER_DAY, *by).agg(
        F.count("*").alias("orders_count"), *sum_columns(*amounts)
    )


def join_customer_cities(
    totals: DataFrame, cities: DataFrame, amounts: Sequence[str] = AMOUNTS
) -> DataFrame:
    """Join customer totals to ``customer_cities``, multiplying amounts (but not order counts) by ``listed``."""
    return totals.join(cities, "customer_id").withColumns(
        {name: F.col(name) * F.col("listed") for name in amounts}
    )


def city_sales(
    orders: DataFrame,
    customers: DataFrame,
    refunds: DataFrame,
    rules: Rules = DEFAULT_RULES,
    amounts: Sequence[str] = AMOUNTS,
) -> DataFrame:
    """Aggregate deduplicated orders into ``orders_count`` and exact amounts per customer, date, channel and city."""
    customer_totals = customer_days(join_refunds(orders, refunds), amounts, rules=rules)
    return join_customer_cities(
        customer_totals, customer_cities(customers, rules), amounts
    )


def city_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return order counts at the same grain as ``city_sales``, without the amount columns."""
    return join_customer_cities(
        customer_days(orders, amounts=()), customer_cities(customers), amounts=()
    )


def daily_city_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return ``orders_count`` for each date and city with sales."""
    return (
        city_orders(orders, customers)
        .groupBy("date", "city")
        .agg(*sum_columns("orders_count"))
    )


def summary_measures() -> list[Column]:
    """Return the six summary aggregates. The input must have at most one row per customer in each group."""
    return [
        F.sum("orders_count").alias("orders_count"),
        F.count("*").alias("unique_customers"),
        F.sum("items_sold").alias("items_sold"),
        *revenue_columns(F.sum("gross"), F.sum("refunds")),
    ]


def daily_totals(sales: DataFrame) -> DataFrame:
    """Aggregate ``city_sales`` output to one row per date, city and channel."""
    return sales.groupBy(*SUMMARY_KEYS).agg(*summary_measures())
