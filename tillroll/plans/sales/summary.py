"""The daily summary: orders, customers, items and revenue per date, city and channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.items import item_value, filter_valid_items
from tillroll.functions.money import cast_decimals_to_double, round_money
from tillroll.plans.sales.order_table import enforce_checks
from tillroll.plans.steps.orders import deduplicate_orders, whole_orders
from tillroll.plans.steps.sales import (
    AMOUNTS,
    city_sales,
    daily_totals,
    summary_measures,
)
from tillroll.schemas import SUMMARY_KEYS
from tillroll.settings import DEFAULT_RULES, Rules
from tillroll.sinks.addresses import export_current_outputs
from tillroll.sinks.csv_exports import (
    CONSOLIDATED_SUMMARY_OUTPUT,
    DAILY_SUMMARY_OUTPUT,
    write_daily_csv,
    write_summary_csv,
)
from tillroll.sinks.store import Store
from tillroll.sources.exports import read_numbered_records
from tillroll.sources.tables import read_sales_inputs

SUMMARY_TABLE = "daily_city_sales"


def daily_summary(
    records: DataFrame,
    customers: DataFrame,
    refunds: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the daily summary from raw records, running the data quality checks enabled in ``rules``."""
    orders = deduplicate_orders(records, rules)
    enforce_checks(orders, customers, rules)
    return daily_totals(city_sales(orders, customers, refunds, rules))


def whole_order_summary(
    records: DataFrame, customers: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Summarize all valid lines. ``missed_gross_eur`` is the gross excluding each order's first valid line."""
    with_first_line = records.withColumn(
        "first_line", item_value(F.get(filter_valid_items(F.col("items")), 0))
    )
    orders = whole_orders(with_first_line).withColumn(
        "missed_gross", F.col("gross") - F.col("first_line")
    )
    sales = city_sales(orders, customers, refunds, amounts=(*AMOUNTS, "missed_gross"))
    missed_gross = round_money(F.sum("missed_gross")).alias("missed_gross_eur")
    return sales.groupBy(*SUMMARY_KEYS).agg(*summary_measures(), missed_gross)


def daily_city_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the main report: daily sales and refunds by city and channel."""
    summary = daily_summary(*read_sales_inputs(spark, data_dir), rules)
    store = Store.for_job(spark, output_dir, SUMMARY_TABLE)
    table = store.replace(SUMMARY_TABLE, summary.sortWithinPartitions(*SUMMARY_KEYS))
    if output_dir:
        export_current_outputs(store, [SUMMARY_TABLE])
    return cast_decimals_to_double(table)


def daily_city_sales_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary over all valid order lines, along with the gross that the default rule omits."""
    return cast_decimals_to_double(
        whole_order_summary(*read_sales_inputs(spark, data_dir))
    )


def daily_summary_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the summary as one CSV file per day for spreadsheet users and return the lines written."""
    store = Store.for_job(spark, output_dir, "daily_summary_export")
    write_daily_csv(store, daily_summary(*read_sales_inputs(spark, data_dir)))
    if output_dir:
        export_current_outputs(store, [DAILY_SUMMARY_OUTPUT])
    return read_numbered_records(spark, store.paths(DAILY_SUMMARY_OUTPUT))


def consolidated_summary_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full summary as a single sorted CSV file and return the lines written."""
    store = Store.for_job(spark, output_dir, "consolidated_summary_export")
    write_summary_csv(store, daily_summary(*read_sales_inputs(spark, data_dir)))
    if output_dir:
        export_current_outputs(store, [CONSOLIDATED_SUMMARY_OUTPUT])
    return read_numbered_records(spark, store.paths(CONSOLIDATED_SUMMARY_OUTPUT)).drop(
        "file_name"
    )
