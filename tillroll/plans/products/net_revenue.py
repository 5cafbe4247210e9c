"""Net revenue per product, with order-level refunds allocated across each order's products."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import (
    line_gross,
    cast_decimals_to_double,
    null_to_zero,
    revenue_columns,
    round_money,
)
from tillroll.operators.balance import repartition_by_size
from tillroll.plans.steps.orders import whole_orders
from tillroll.plans.steps.refunds import join_refunds
from tillroll.sources.tables import read_tables

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def allocate_refunds(records: DataFrame, refunds: DataFrame) -> DataFrame:
    """Return the unrounded ``gross`` and the allocated ``refunds``, rounded to whole cents, per order and ``sku``.

    Products are weighted by gross, or equally if none has a positive gross. Cents left over after rounding down are
    assigned by the largest remainder method, so the allocations sum to the order's refunds. Each task groups and
    sorts all lines of its orders, so the orders are repartitioned first to keep tasks small.
    """
    lines = repartition_by_size(
        join_refunds(whole_orders(records), refunds), "order_id"
    ).select(
        "order_id",
        (round_money("refunds") * 100).cast(_INTEGER_DECIMAL_TYPE).alias("cents"),
        F.inline("items"),
    )
    products = lines.groupBy("order_id", "cents", "sku").agg(
        F.sum(line_gross(null_to_zero("qty"), F.col("unit_price"))).alias("gross")
    )
    order_window = Window.partitionBy("order_id")
    weight = (F.greatest("gross", F.lit(0)) * 1_000_000).cast(_INTEGER_DECIMAL_TYPE)
    weighted = products.withColumn(
        "weight", F.when(F.max(weight).over(order_window) > 0, weight).otherwise(1)
    )
    prorated = weighted.withColumn(
        "total", F.sum("weight").over(order_window)
    ).withColumns(
        {
            "whole": F.expr("abs(cents) * weight DIV total"),
            "remainder": F.expr("abs(cents) * weight % total"),
        }
    )
    remainder_rank = F.row_number().over(
        order_window.orderBy(F.desc("remainder"), F.asc_nulls_last("sku"))
    )
    share_cents = F.col("whole") + (
        remainder_rank <= F.abs("cents") - F.sum("whole").over(order_window)
    ).cast("int")
    signed_cents = F.when(F.col("cents") < 0, -share_cents).otherwise(share_cents)
    return prorated.select(
        "order_id", "sku", "gross", (signed_cents * F.expr("0.01")).alias("refunds")
    )


def sku_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's revenue net of its allocated refunds, which reconcile to the cent."""
    allocations = allocate_refunds(
        *read_tables(spark, data_dir, "order_records", "refund_records")
    )
    revenue = revenue_columns(F.sum("gross"), F.sum("refunds"))
    return cast_decimals_to_double(
        allocations.groupBy("sku").agg(F.count("*").alias("orders_count"), *revenue)
    )
