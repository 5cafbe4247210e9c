"""Full refresh of all five outputs from a single snapshot of the inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import line_gross, null_to_zero
from tillroll.operators.unions import union_by_name
from tillroll.plans.sales.lines import publish_rejects
from tillroll.plans.sales.order_table import ORDER_TABLE, enforce_checks, order_table
from tillroll.plans.sales.summary import SUMMARY_TABLE
from tillroll.plans.steps.orders import deduplicate_orders
from tillroll.plans.steps.sales import city_sales, daily_totals
from tillroll.schemas import SUMMARY_COLUMNS, SUMMARY_KEYS
from tillroll.session import run_concurrently
from tillroll.settings import DEFAULT_RULES, SUMMARY_CSV, CsvFormat, Rules
from tillroll.sinks.addresses import export_current_outputs
from tillroll.sinks.csv_exports import (
    CONSOLIDATED_SUMMARY_OUTPUT,
    DAILY_SUMMARY_OUTPUT,
    REJECTS_OUTPUT,
    write_daily_csv,
    write_summary_csv,
)
from tillroll.sinks.store import Store
from tillroll.sources.exports import read_rejects, read_summary_csv
from tillroll.sources.tables import read_sales_inputs
from tillroll.workspace import materialize

SALES_OUTPUTS = (
    REJECTS_OUTPUT,
    ORDER_TABLE,
    SUMMARY_TABLE,
    DAILY_SUMMARY_OUTPUT,
    CONSOLIDATED_SUMMARY_OUTPUT,
)


def build_validated_orders(
    records: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate orders, materialize them for reuse by all outputs, and run the checks enabled in ``rules``."""
    required_columns = (
        "order_id",
        "customer_id",
        "channel",
        "created_at",
        "order_date",
        "items_sold",
        "gross",
    )
    orders = materialize(deduplicate_orders(records, rules).select(*required_columns))
    enforce_checks(orders, customers, rules)
    return orders


def publish_sales(
    store: Store,
    records: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    refunds: DataFrame,
    rules: Rules = DEFAULT_RULES,
    csv_format: CsvFormat = SUMMARY_CSV,
    columns: Sequence[str] = SUMMARY_COLUMNS,
) -> None:
    """Replace the rejects, both tables and both CSV exports in one release.

    ``orders`` must be the result of ``build_validated_orders`` for ``records``. A DataFrame's file listing
    is fixed when it is created, so files that arrive during the run are excluded from every output.
    """

    def publish_summary() -> None:
        totals = daily_totals(city_sales(orders, customers, refunds, rules))
        summary = store.replace(
            SUMMARY_TABLE, totals.sortWithinPartitions(*SUMMARY_KEYS)
        )
        run_concurrently(
            store.spark,
            lambda: write_daily_csv(store, summary, csv_format, columns),
            lambda: write_summary_csv(store, summary, csv_format, columns),
        )

    with store.release():
        run_concurrently(
            store.spark,
            publish_summary,
            lambda: store.replace(ORDER_TABLE, order_table(orders, customers, rules)),
            lambda: publish_rejects(store, records, rules, csv_format.encoding),
        )


def control_totals(store: Store, csv_format: CsvFormat = SUMMARY_CSV) -> DataFrame:
    """Read back each of the five outputs and return its row count and item, gross and net totals."""
    spark = store.spark
    rejects = read_rejects(spark, store.paths(REJECTS_OUTPUT))
    quantity = F.col("item_qty")
    items = F.col("items_sold")
    gross = F.col("gross_revenue_eur")
    summaries = {
        SUMMARY_TABLE: store.read(SUMMARY_TABLE),
        "daily_summary_export": read_summary_csv(
            spark, store.paths(DAILY_SUMMARY_OUTPUT), csv_format
        ),
        "consolidated_summary_export": read_summary_csv(
            spark, store.paths(CONSOLIDATED_SUMMARY_OUTPUT), csv_format
        ),
    }
    return union_by_name(
        [
            _totals(
                REJECTS_OUTPUT,
                rejects,
                quantity,
                line_gross(quantity, F.col("item_unit_price")),
            ),
            _totals(ORDER_TABLE, store.read(ORDER_TABLE), items, gross),
            *[
                _totals(name, df, items, gross, F.col("net_revenue_eur"))
                for name, df in summaries.items()
            ],
        ]
    )


def _totals(
    output_name: str,
    df: DataFrame,
    items: Column,
    gross: Column,
    net: Column | None = None,
) -> DataFrame:
    return df.agg(
        F.lit(output_name).alias("output"),
        F.count("*").alias("row_count"),
        null_to_zero(F.sum(items)).alias("items"),
        null_to_zero(F.sum(gross)).cast("double").alias("gross_eur"),
        (F.lit(None) if net is None else null_to_zero(F.sum(net)))
        .cast("double")
        .alias("net_eur"),
    )


def full_sales_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild all outputs from the full input tables and return control totals for sign-off."""
    records, customers, refunds = read_sales_inputs(spark, data_dir)
    store = Store.for_job(spark, output_dir, "full_sales_refresh")
    publish_sales(
        store,
        records,
        build_validated_orders(records, customers, rules),
        customers,
        refunds,
        rules,
    )
    if output_dir:
        export_current_outputs(store, SALES_OUTPUTS)
    return control_totals(store)
