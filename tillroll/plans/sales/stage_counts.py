"""Row counts for each pipeline stage, from raw records to the summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.items import (
    count_items,
    filter_rejected_items,
    filter_valid_items,
)
from tillroll.functions.money import null_to_zero
from tillroll.operators.unions import union_by_name
from tillroll.plans.sales.order_table import has_order_keys
from tillroll.plans.steps.customers import customer_row_counts
from tillroll.plans.steps.orders import deduplicate_orders
from tillroll.plans.steps.sales import has_summary_keys
from tillroll.settings import DEFAULT_RULES, Rules
from tillroll.sources.tables import read_tables

STAGES = (
    "paid",
    "explode",
    "negative_price",
    "null_price",
    "deduplicate",
    "null_keys",
    "join_customers",
    "active",
    "summary_keys",
)


def stage_counts(
    records: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return input and output row counts per stage. ``rows_removed`` is negative when a stage fans out.

    ``orders`` must be the deduplicated orders from ``records``. Each is aggregated once, without running the
    individual stages. The grain is records through ``paid``, line items through ``null_price``, then orders.
    """
    partial_counts = _record_stage_counts(records, rules).unionByName(
        _order_stage_counts(orders, customers, rules), allowMissingColumns=True
    )
    totals = partial_counts.agg(
        *[null_to_zero(F.sum(name)).alias(name) for name in ("records", *STAGES)]
    )
    stage_structs = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(stage).alias("stage"),
            F.col(previous).alias("rows_in"),
            F.col(stage).alias("rows_out"),
            (F.col(previous) - F.col(stage)).alias("rows_removed"),
        )
        for step, (previous, stage) in enumerate(
            zip(("records", *STAGES), STAGES), start=1
        )
    ]
    return totals.select(F.inline(F.array(*stage_structs)))


def order_run_counts(
    records: DataFrame, orders: DataFrame, published_orders: DataFrame, rules: Rules
) -> DataFrame:
    """Return row counts for the four order table stages, including lines rejected by the price rule."""
    counts = [
        df.agg(F.count("*").alias(name))
        for name, df in (("kept", orders), ("published", published_orders))
    ]
    count_columns = (
        "records",
        "paid",
        "explode",
        "negative_price",
        "null_price",
        "kept",
        "published",
    )
    totals = union_by_name([_record_stage_counts(records, rules), *counts]).agg(
        *(null_to_zero(F.sum(name)).alias(name) for name in count_columns)
    )
    return totals.selectExpr("""stack(4,
            1, 'paid', records, paid, 0L,
            2, 'valid_price', explode, null_price, explode - negative_price,
            3, 'deduplicate', null_price, kept, 0L,
            4, 'active', kept, published, 0L
        ) AS (step, stage, rows_in, rows_out, rejected_lines)""")


def _record_stage_counts(records: DataFrame, rules: Rules) -> DataFrame:
    is_paid = F.col("payment_status") == rules.payment_status
    items = F.when(is_paid, F.col("items"))
    rejected_count = (
        count_items(filter_rejected_items(items))
        if rules.exclude_negative_prices
        else F.lit(0)
    )
    line_counts = records.select(
        is_paid.alias("is_paid"),
        F.isnull("order_id").alias("lacks_id"),
        count_items(items).alias("lines"),
        rejected_count.alias("rejected"),
        count_items(
            filter_valid_items(items, allow_negative=not rules.exclude_negative_prices)
        ).alias("valid"),
    )
    return line_counts.agg(
        F.count("*").alias("records"),
        F.count_if("is_paid").alias("paid"),
        F.sum("lines").alias("explode"),
        F.sum(F.col("lines") - F.col("rejected")).alias("negative_price"),
        F.sum("valid").alias("null_price"),
        # Candidates with a null order id deduplicate to a single row, which the next stage drops.
        F.bool_or(F.col("lacks_id") & (F.col("valid") > 0))
        .cast("bigint")
        .alias("deduplicate"),
    )


def _order_stage_counts(
    orders: DataFrame, customers: DataFrame, rules: Rules
) -> DataFrame:
    per_customer = orders.groupBy("customer_id").agg(
        F.count("*").alias("kept"),
        F.count_if(has_order_keys(rules)).alias("complete"),
        F.count_if(has_summary_keys(rules)).alias("dated"),
    )
    return per_customer.join(
        customer_row_counts(customers, rules), "customer_id", "left"
    ).agg(
        F.sum("kept").alias("deduplicate"),
        F.sum("complete").alias("null_keys"),
        F.sum(F.col("complete") * F.coalesce("listed_rows", F.lit(1))).alias(
            "join_customers"
        ),
        F.sum(F.col("complete") * F.col("active_rows")).alias("active"),
        F.sum(F.col("dated") * F.col("reported_rows")).alias("summary_keys"),
    )


def run_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input and output rows of each cleaning stage to show where rows are dropped."""
    records, customers = read_tables(
        spark, data_dir, "order_records", "customer_records"
    )
    return stage_counts(records, deduplicate_orders(records), customers)
