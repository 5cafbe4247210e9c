"""Migration parity check: compare the order table under the legacy single-node rules and the current rules."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.items import count_items
from tillroll.functions.money import is_priced, cast_decimals_to_double
from tillroll.operators.compare import compare_tables
from tillroll.plans.sales.order_table import order_table
from tillroll.plans.steps.orders import deduplicate_orders
from tillroll.schemas import ITEM
from tillroll.sources.tables import read_tables

GROSS_TOLERANCE = Decimal("0.01")


def legacy_order_table(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the order table using the legacy job's rules, which differ only in how they handle missing values.

    The legacy job defaulted a missing price to zero, a record without items to one empty item, and a missing
    ``is_active`` flag to true. With those defaults filled in, the current rules reproduce its output.
    """

    def fill_missing_price(item: Column) -> Column:
        price = F.when(is_priced(item["unit_price"]), item["unit_price"]).otherwise(0.0)
        return F.struct(item["qty"].alias("qty"), price.alias("unit_price"))

    items = F.when(count_items(F.col("items")) > 0, F.col("items")).otherwise(
        F.array(F.lit(None).cast(ITEM))
    )
    orders = deduplicate_orders(
        records.withColumn("items", F.transform(items, fill_missing_price))
    )
    return order_table(
        orders, customers.fillna({"is_active": "true"}), keys_like=records
    )


def order_table_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the orders that differ in row count, items sold or attributes, or by more than a cent in gross revenue."""
    old, new = (
        t.withColumnsRenamed({"items_sold": "items", "gross_revenue_eur": "gross_eur"})
        for t in (old, new)
    )
    return compare_tables(
        old,
        new,
        ["order_id"],
        {"items": 0, "gross_eur": GROSS_TOLERANCE},
        has_hot_keys=False,
    )


def version_parity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that differ between the legacy rules and the current ones."""
    records, customers = read_tables(
        spark, data_dir, "order_records", "customer_records"
    )
    current = order_table(deduplicate_orders(records), customers, keys_like=records)
    return cast_decimals_to_double(
        order_table_differences(legacy_order_table(records, customers), current)
    )
