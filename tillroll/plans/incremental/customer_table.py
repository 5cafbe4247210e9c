"""Maintain a customer table with one row per id by upserting full exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.dedup import keep_first_row
from tillroll.plans.steps.customers import clean_customers
from tillroll.sinks.store import Store
from tillroll.sources.tables import read_table

CUSTOMER_TABLE = "customers"


def deduplicate_customers(export: DataFrame) -> DataFrame:
    """Keep one row per customer id, preferring active rows and then ordering by city ascending, nulls last."""
    customers = clean_customers(export).dropna(subset="customer_id")
    return keep_first_row(
        customers, ["customer_id"], [F.desc("is_active"), F.asc_nulls_last("city")]
    )


def merge_customer_export(store: Store, export: DataFrame) -> DataFrame:
    """Upsert an export into the stored table and return the result, with each row's change type in ``change``.

    The change type is ``inserted``, ``updated``, ``unchanged`` or ``absent`` (missing from the export but
    retained in the table). An export is a full snapshot, so the whole table is rewritten.
    """
    incoming = deduplicate_customers(export)
    stored = (
        store.read(CUSTOMER_TABLE) if CUSTOMER_TABLE in store else incoming.limit(0)
    )
    attributes = F.struct("city", "is_active")
    joined = stored.select("customer_id", attributes.alias("old")).join(
        incoming.select("customer_id", attributes.alias("new")), "customer_id", "full"
    )
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "absent")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    current = joined.withColumn("current", F.coalesce("new", "old"))
    merged = current.select("customer_id", "current.*", change_type.alias("change"))
    return store.replace(CUSTOMER_TABLE, merged)


def customer_refresh_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the new customer export into the stored table, initializing it from the old export on the first run."""
    store = Store.for_job(spark, output_dir, "customer_refresh_upsert")
    if CUSTOMER_TABLE not in store:
        merge_customer_export(store, read_table(spark, data_dir, "customer_records"))
    return merge_customer_export(store, read_table(spark, data_dir, "customer_refresh"))
