"""Reconcile records and revenue between the raw files and the summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.items import (
    count_items,
    item_value,
    total_value,
    filter_valid_items,
)
from tillroll.functions.money import (
    is_valid_price,
    cast_decimals_to_double,
    null_to_zero,
)
from tillroll.operators.balance import join_lookup
from tillroll.operators.lines import explode_items
from tillroll.plans.sales.order_table import has_order_keys
from tillroll.plans.steps.customers import customer_row_counts
from tillroll.plans.steps.orders import is_paid, deduplicate_orders
from tillroll.plans.steps.sales import has_summary_keys, sum_columns
from tillroll.schemas import RECORD_KEY
from tillroll.sources.tables import read_tables


def record_outcomes(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each record's outcome in ``fate``: ``reported``, or the first rule that excluded it.

    Deduplicated orders are joined back on file and position rather than order id, so a heavily
    duplicated order does not skew the join.
    """
    pre_dedup_outcome = (
        F.when(~is_paid(), "not_paid")
        .when(count_items(F.col("items")) == 0, "no_items")
        .when(count_items(filter_valid_items(F.col("items"))) == 0, "no_valid_item")
        .when(F.isnull("order_id"), "no_order_id")
    )
    post_dedup_outcome = (
        F.when(~has_order_keys(), "null_key")
        .when(F.isnull("listed_rows"), "unknown_customer")
        .when(F.col("active_rows") == 0, "inactive_customer")
        .when(F.isnull("order_date"), "unreadable_date")
        .when(F.col("reported_rows") == 0, "no_city")
        .otherwise("reported")
    )
    orders = join_lookup(
        deduplicate_orders(records),
        customer_row_counts(customers),
        "customer_id",
        "left",
        keys_like=records,
    )
    return (
        records.select(*RECORD_KEY, "order_id", pre_dedup_outcome.alias("alone"))
        .join(
            orders.select(*RECORD_KEY, post_dedup_outcome.alias("once_kept")),
            list(RECORD_KEY),
            "left",
        )
        .select(
            *RECORD_KEY,
            "order_id",
            F.coalesce("alone", "once_kept", F.lit("duplicate")).alias("fate"),
        )
    )


def file_revenue_bridge(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Reconcile each file's submitted value to its reported gross, attributing exclusions to the first failed rule."""
    bridge = _submitted_values(records).join(
        _first_copy_values(records, customers), "source_file", "left"
    )
    all_lines_value = null_to_zero("whole")
    first_lines_value = null_to_zero("first_lines")
    retained_value = null_to_zero("kept")
    return bridge.select(
        "source_file",
        "submitted_eur",
        "unpaid_eur",
        "rejected_eur",
        "no_id_eur",
        (F.col("candidate_eur") - all_lines_value).alias("duplicate_eur"),
        (all_lines_value - first_lines_value).alias("later_lines_eur"),
        (first_lines_value - retained_value).alias("excluded_eur"),
        retained_value.alias("kept_eur"),
        null_to_zero("reported").alias("reported_eur"),
    )


def _submitted_values(records: DataFrame) -> DataFrame:
    """Sum the submitted value per file, broken down by row-level validation outcome."""
    category = (
        F.when(~is_paid(), "unpaid")
        .when(
            is_valid_price(F.col("item.unit_price")),
            F.when(F.isnull("order_id"), "no_id").otherwise("candidate"),
        )
        .otherwise("rejected")
    )
    category_totals = (
        explode_items(records, keep_empty=True)
        .groupBy("source_file", category.alias("bucket"))
        .agg(F.sum(item_value(F.col("item"))).alias("value"))
    )
    category_aggs = [
        null_to_zero(F.sum(F.when(F.col("bucket") == name, F.col("value")))).alias(
            f"{name}_eur"
        )
        for name in ("unpaid", "rejected", "no_id", "candidate")
    ]
    return category_totals.groupBy("source_file").agg(
        F.sum("value").alias("submitted_eur"), *category_aggs
    )


def _first_copy_values(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum the value of deduplicated orders per file at each stage leading to the summary.

    Orders are joined to customers before aggregation, so each task holds only a few partial sums per file.
    """
    orders = deduplicate_orders(
        records.withColumn("whole", total_value(filter_valid_items(F.col("items"))))
    )
    eligible_gross = F.when(has_summary_keys(), F.col("gross"))
    subtotals = (
        join_lookup(
            orders.withColumn("placed", eligible_gross),
            customer_row_counts(customers),
            "customer_id",
            "left",
            records,
        )
        .groupBy("source_file", "reported_rows")
        .agg(*sum_columns("whole", "placed"), F.sum("gross").alias("first_lines"))
    )
    return subtotals.groupBy("source_file").agg(
        *sum_columns("whole", "first_lines"),
        F.sum(F.when(F.col("reported_rows") > 0, F.col("placed"))).alias("kept"),
        F.sum(F.col("placed") * F.col("reported_rows")).alias("reported"),
    )


def order_record_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every raw record, to explain why an order is missing from the report."""
    return record_outcomes(
        *read_tables(spark, data_dir, "order_records", "customer_records")
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the value submitted in each daily file with the revenue reported from it."""
    return cast_decimals_to_double(
        file_revenue_bridge(
            *read_tables(spark, data_dir, "order_records", "customer_records")
        )
    )
