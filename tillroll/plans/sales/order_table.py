"""The order table: paid, deduplicated orders, with one row per matching active customer record."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.errors import DataQualityError
from tillroll.functions.money import (
    cast_decimals_to_double,
    revenue_columns,
    round_money,
)
from tillroll.plans.steps.customers import join_customers, require_unique_customers
from tillroll.plans.steps.orders import deduplicate_orders, whole_orders
from tillroll.plans.steps.refunds import join_refunds
from tillroll.schemas import ORDER_TABLE_COLUMNS
from tillroll.settings import DEFAULT_RULES, Rules
from tillroll.sinks.addresses import export_current_outputs
from tillroll.sinks.store import Store
from tillroll.sources.tables import read_sales_inputs, read_tables

ORDER_TABLE = "orders_clean"


def has_order_keys(rules: Rules = DEFAULT_RULES) -> Column:
    """Check that ``customer_id``, ``channel`` and ``created_at`` are non-null, unless the rules allow null keys."""
    is_complete = F.expr(
        "customer_id IS NOT NULL AND channel IS NOT NULL AND created_at IS NOT NULL"
    )
    return is_complete | F.lit(not rules.drop_null_keys)


def order_table(
    orders: DataFrame,
    customers: DataFrame,
    rules: Rules = DEFAULT_RULES,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Build the order table from deduplicated orders. An unknown customer gives no row; one listed twice gives two."""
    joined = join_customers(
        orders.filter(has_order_keys(rules)), customers, rules, keys_like
    )
    return joined.withColumn("gross_revenue_eur", round_money("gross")).select(
        *ORDER_TABLE_COLUMNS
    )


def whole_order_table(
    records: DataFrame, customers: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Build the order table from all valid lines of each order, including refunds and net revenue."""
    orders = join_refunds(whole_orders(records).filter(has_order_keys()), refunds)
    return join_customers(orders, customers, keys_like=records).select(
        "order_id",
        "customer_id",
        "city",
        "channel",
        "order_date",
        "line_count",
        "items_sold",
        *revenue_columns(F.col("gross"), F.col("refunds")),
    )


def enforce_checks(orders: DataFrame, customers: DataFrame, rules: Rules) -> None:
    """Run the data quality checks enabled in ``rules``. Call this before publishing any output."""
    if rules.require_unique_customers:
        require_unique_customers(customers)
    if rules.strict_dates:
        undated = join_customers(
            orders.filter(has_order_keys(rules) & F.isnull("order_date")),
            customers,
            rules,
        )
        if example := undated.select("order_id", "created_at").first():
            raise DataQualityError(
                f"order {example.order_id} has an unreadable date: {example.created_at!r}"
            )


def orders_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish valid, deduplicated orders for analysts who need more detail than the summary.

    With ``Rules(strict_dates=True)``, an unparseable date fails the job before it writes.
    """
    records, customers = read_tables(
        spark, data_dir, "order_records", "customer_records"
    )
    orders = deduplicate_orders(records, rules)
    enforce_checks(orders, customers, rules)
    store = Store.for_job(spark, output_dir, ORDER_TABLE)
    table = store.replace(
        ORDER_TABLE, order_table(orders, customers, rules, keys_like=records)
    )
    if output_dir:
        export_current_outputs(store, [ORDER_TABLE])
    return cast_decimals_to_double(table)


def orders_clean_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order table aggregated over all valid lines of each order instead of a single line."""
    return cast_decimals_to_double(
        whole_order_table(*read_sales_inputs(spark, data_dir))
    )
