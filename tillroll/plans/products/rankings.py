"""Products ranked by revenue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.money import (
    line_gross,
    cast_decimals_to_double,
    null_to_zero,
    round_money,
)
from tillroll.operators.balance import join_lookup
from tillroll.operators.dedup import top_n_per_key
from tillroll.operators.ordered import running_totals
from tillroll.plans.steps.customers import customer_cities
from tillroll.plans.steps.orders import sold_items, whole_orders
from tillroll.sources.tables import read_table, read_tables

CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def _sales_measures() -> list[Column]:
    gross = F.sum(line_gross(F.col("qty"), F.col("unit_price")))
    return [
        null_to_zero(F.sum("qty")).alias("items_sold"),
        round_money(null_to_zero(gross)).alias("gross_revenue_eur"),
    ]


def _revenue_sort_keys() -> list[Column]:
    return [F.desc("gross_revenue_eur"), F.asc("sku")]


def city_best_sellers(
    records: DataFrame, customers: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top products by gross per month and city. An order counts once in each of its customer's cities."""
    orders = whole_orders(records).dropna(subset="order_date")
    city_orders = join_lookup(
        orders, customer_cities(customers), "customer_id", keys_like=records
    )
    lines = sold_items(
        city_orders.withColumn("items", _mark_first_lines(F.col("items"))),
        "order_date",
        "city",
    )
    totals = lines.groupBy(
        month_start(F.col("order_date")).alias("month"), "city", "sku"
    ).agg(F.count_if("is_first").alias("orders_count"), *_sales_measures())
    ranked = top_n_per_key(
        totals, ["month", "city"], _revenue_sort_keys(), top_n, "sales_rank"
    )
    return ranked.select(
        "month",
        "city",
        "sales_rank",
        "sku",
        "orders_count",
        "items_sold",
        "gross_revenue_eur",
    )


def _mark_first_lines(items: Column) -> Column:
    """Flag one item per product as ``is_first``, so that distinct orders are counted without shuffling their ids."""
    by_sku = F.sort_array(
        F.transform(
            items, lambda item: F.struct(item["sku"], item["qty"], item["unit_price"])
        )
    )
    previous_skus = F.array_prepend(by_sku["sku"], None)
    return F.zip_with(
        by_sku,
        previous_skus,
        lambda item, sku: item.withField("is_first", ~item["sku"].eqNullSafe(sku)),
    )


def abc_classes(records: DataFrame) -> DataFrame:
    """Return each product's rank, cumulative gross share and ABC class, based on higher-ranked products' share."""
    totals = (
        sold_items(whole_orders(records))
        .filter("qty > 0")
        .groupBy("sku")
        .agg(*_sales_measures())
    )
    gross = F.col("gross_revenue_eur")
    ranked, grand_totals = running_totals(
        totals, _revenue_sort_keys(), {"sales_rank": F.lit(1), "through": gross}
    )
    total_gross = F.lit(grand_totals["through"])
    preceding_gross = F.col("through") - gross
    abc_class = (
        F.when(preceding_gross * 100 < total_gross * CLASS_A_PERCENT, "A")
        .when(preceding_gross * 100 < total_gross * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    share = F.try_divide(F.col("through").cast("double"), total_gross.cast("double"))
    return ranked.select(
        *totals.columns,
        "sales_rank",
        share.alias("cumulative_share"),
        abc_class.alias("abc_class")
    )


def top_skus_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by gross revenue for each city and month."""
    return cast_decimals_to_double(
        city_best_sellers(
            *read_tables(spark, data_dir, "order_records", "customer_records")
        )
    )


def sku_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A (first 80% of gross revenue), B (next 15%) or C (the rest)."""
    return cast_decimals_to_double(
        abc_classes(read_table(spark, data_dir, "order_records"))
    )
