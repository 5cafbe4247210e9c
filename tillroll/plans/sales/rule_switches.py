"""What-if summaries that preview how each business rule flag affects the sales figures."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.items import item_value, filter_valid_items
from tillroll.functions.money import cast_decimals_to_double, null_to_zero
from tillroll.operators.unions import union_by_name
from tillroll.plans.steps.customers import customer_cities
from tillroll.plans.steps.orders import earliest_copy_value, with_order_time
from tillroll.plans.steps.refunds import join_refunds
from tillroll.plans.steps.sales import (
    customer_days,
    join_customer_cities,
    summary_measures,
)
from tillroll.schemas import SUMMARY_KEYS
from tillroll.settings import Rules
from tillroll.sources.tables import read_sales_inputs

_FIRST_ITEM_COLUMNS = {True: "first_valid_item", False: "first_priced_item"}


def summaries_by_setting(
    records: DataFrame,
    customers: DataFrame,
    refunds: DataFrame,
    statuses: Sequence[str] = ("paid", "pending"),
) -> DataFrame:
    """Build the summary for every combination of payment status and the two exclusion flags.

    The records are read and shuffled once: a single aggregation selects each order's line for all combinations.
    """
    first_items = {
        name: F.get(filter_valid_items(F.col("items"), not exclude), 0)
        for exclude, name in _FIRST_ITEM_COLUMNS.items()
    }
    filtered_records = with_order_time(
        records.filter(
            F.col("order_id").isNotNull() & F.col("payment_status").isin(*statuses)
        )
    )
    scenario_lines = F.array(
        *[
            _earliest_copy_line(status, exclude)
            for status, exclude in product(statuses, _FIRST_ITEM_COLUMNS)
        ]
    )
    per_order = (
        filtered_records.withColumns(first_items)
        .groupBy("order_id")
        .agg(scenario_lines.alias("picks"))
    )
    orders = (
        join_refunds(per_order, refunds)
        .select("refunds", F.inline("picks"))
        .select("*", "line.*")
        .withColumns(
            {"items_sold": null_to_zero("item.qty"), "gross": item_value(F.col("item"))}
        )
    )
    customer_totals = customer_days(
        orders, by=("payment_status", "exclude_negative_prices")
    )
    sales = join_customer_cities(
        customer_totals,
        union_by_name(
            [_cities_for_setting(customers, exclude) for exclude in (True, False)]
        ),
    )
    scenario_keys = (
        "payment_status",
        "exclude_inactive_customers",
        "exclude_negative_prices",
    )
    return sales.groupBy(*scenario_keys, *SUMMARY_KEYS).agg(*summary_measures())


def _earliest_copy_line(status: str, exclude_negative: bool) -> Column:
    item = F.col(_FIRST_ITEM_COLUMNS[exclude_negative])
    line = F.struct(
        "customer_id",
        "channel",
        F.col("order_time").cast("date").alias("order_date"),
        item.alias("item"),
    )
    return F.struct(
        F.lit(status).alias("payment_status"),
        F.lit(exclude_negative).alias("exclude_negative_prices"),
        earliest_copy_value(
            line, among=(F.col("payment_status") == status) & item.isNotNull()
        ).alias("line"),
    )


def _cities_for_setting(customers: DataFrame, exclude_inactive: bool) -> DataFrame:
    cities = customer_cities(
        customers, Rules(exclude_inactive_customers=exclude_inactive)
    )
    return cities.withColumn("exclude_inactive_customers", F.lit(exclude_inactive))


def sales_by_rule_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary for eight scenarios: paid or pending, with each exclusion flag on and off."""
    return cast_decimals_to_double(
        summaries_by_setting(*read_sales_inputs(spark, data_dir))
    )
