"""The monthly pipelines, from landing files to published outputs.

The sales run is the full pipeline. The orders run is a shorter, more lenient one that stops at the order
table. Both combine all input folders and publish in a single release, so they are safe to rerun.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillroll.functions.dates import lenient_date
from tillroll.functions.flags import to_flag
from tillroll.functions.money import cast_decimals_to_double
from tillroll.functions.text import is_decimal_number
from tillroll.operators.balance import join_lookup
from tillroll.operators.dedup import keep_first_row
from tillroll.plans.sales.lines import publish_rejects
from tillroll.plans.sales.order_table import ORDER_TABLE, enforce_checks, order_table
from tillroll.plans.sales.refresh import (
    SALES_OUTPUTS,
    build_validated_orders,
    publish_sales,
)
from tillroll.plans.sales.stage_counts import order_run_counts, stage_counts
from tillroll.plans.sales.summary import SUMMARY_TABLE
from tillroll.plans.steps.orders import candidate_copies, with_order_totals
from tillroll.schemas import RECORD_KEY
from tillroll.session import run_concurrently
from tillroll.settings import Rules, Settings, month_bounds
from tillroll.sinks.addresses import SUMMARY_FILES, export_current_outputs
from tillroll.sinks.csv_exports import REJECTS_OUTPUT
from tillroll.sinks.databases import publish_to_catalog, publish_to_jdbc
from tillroll.sinks.store import Store
from tillroll.sources.csv_files import scan_customers, scan_refunds
from tillroll.sources.landing import Landing, open_landing
from tillroll.sources.order_json import (
    QUARANTINE_TABLE,
    faults,
    good_records,
    scan_daily_range,
)
from tillroll.workspace import materialize, new_output_dir

log = logging.getLogger(__name__)

STAGE_COUNTS = "stage_counts"


def run_sales(spark: SparkSession, settings: Settings) -> Store:
    """Publish a month's rejects, order table, summary, CSV exports, quarantine and stage counts.

    The run fails before writing if there is no customers file or no order file. No refunds file means no refunds.
    """
    landing = open_landing(spark, settings.input_dir)
    parsed_records, customers = _load_month(landing, settings)
    records = good_records(parsed_records)
    rules = settings.rules
    csv = settings.summary_csv
    orders = build_validated_orders(records, customers, rules)
    refunds = scan_refunds(landing, settings.refunds_file, settings.input_csv)
    store = Store(spark, settings.output_dir)
    with store.release():
        run_concurrently(
            spark,
            lambda: publish_sales(
                store,
                records,
                orders,
                customers,
                refunds,
                rules,
                csv,
                settings.output_columns,
            ),
            lambda: store.replace(QUARANTINE_TABLE, faults(parsed_records)),
            lambda: store.replace(
                STAGE_COUNTS, stage_counts(records, orders, customers, rules)
            ),
        )
    _log_and_publish_outputs(store, settings, *SALES_OUTPUTS)
    if settings.summary_dir:
        export_current_outputs(store, SUMMARY_FILES, settings.summary_dir)
    return store


def run_orders(spark: SparkSession, settings: Settings) -> Store:
    """Publish a month's rejects, quarantine, order table and row counts, with inferred flags and lenient dates."""
    parsed_records, customers = _load_month(
        open_landing(spark, settings.input_dir), settings
    )
    records = good_records(parsed_records)
    rules = replace(settings.rules, drop_null_keys=False)
    orders, customers = lenient_orders(records, rules), materialize(
        with_inferred_flags(customers)
    )
    enforce_checks(orders, customers, rules)
    store = Store(spark, settings.output_dir)
    with store.release():
        table, *_ = run_concurrently(
            spark,
            lambda: store.replace(
                ORDER_TABLE, order_table(orders, customers, rules, keys_like=records)
            ),
            lambda: publish_rejects(
                store, records, rules, settings.summary_csv.encoding
            ),
            lambda: store.replace(QUARANTINE_TABLE, faults(parsed_records)),
        )
        store.replace(STAGE_COUNTS, order_run_counts(records, orders, table, rules))
    _log_and_publish_outputs(store, settings, REJECTS_OUTPUT, ORDER_TABLE)
    return store


def lenient_orders(records: DataFrame, rules: Rules) -> DataFrame:
    """Deduplicate orders using the lenient rules of the orders run.

    Duplicates are ranked by ``created_at`` as a string, nulls first; records without an id form one order; any
    ISO-like date is accepted; and an order without any quantity has null totals instead of zeros.
    """
    candidates = with_order_totals(candidate_copies(records, rules), rules)
    has_quantity = (
        F.array_max("items.qty") if rules.counts_whole_orders else F.col("qty")
    ).isNotNull()
    with_totals = candidates.withColumns(
        {name: F.when(has_quantity, F.col(name)) for name in ("items_sold", "gross")}
    )
    deduplicated = keep_first_row(
        with_totals,
        ["order_id"],
        [F.asc_nulls_first("created_at"), *RECORD_KEY, "item_pos"],
    )
    return deduplicated.withColumn("order_date", lenient_date(F.col("created_at")))


def with_inferred_flags(customers: DataFrame) -> DataFrame:
    """Parse ``is_active`` with a type inferred per file: numeric if all its values are numbers, otherwise string."""
    flag = F.col("is_active")
    file_types = customers.groupBy("source_file").agg(
        F.bool_and(is_decimal_number(flag)).alias("is_numeric")
    )
    is_active = F.when(
        F.col("is_numeric"), to_flag(flag.try_cast("double"), DoubleType())
    ).otherwise(to_flag(flag))
    return join_lookup(customers, file_types, "source_file").select(
        "customer_id", "city", is_active.alias("is_active")
    )


def _load_month(landing: Landing, settings: Settings) -> list[DataFrame]:
    """Check that both required sources exist, then parse and materialize each once for reuse across outputs."""
    customers = scan_customers(landing, settings.customers_file, settings.input_csv)
    records = scan_daily_range(
        landing, *month_bounds(settings.month), settings.orders_pattern
    )
    return run_concurrently(
        records.sparkSession,
        lambda: materialize(records),
        lambda: materialize(customers),
    )


def _log_and_publish_outputs(store: Store, settings: Settings, *outputs: str) -> None:
    """Log a completed run's row counts and publish its outputs to any configured fixed paths, catalog or JDBC sink."""
    for stage in sorted(store.read(STAGE_COUNTS).collect()):
        log.info(
            "%s: %d rows in, %d rows out", stage.stage, stage.rows_in, stage.rows_out
        )
    if settings.fixed_addresses:
        export_current_outputs(store, outputs)
    for name in sorted({ORDER_TABLE, SUMMARY_TABLE}.intersection(outputs)):
        if settings.catalog_database:
            publish_to_catalog(store, name, settings.catalog_database)
        if settings.jdbc_url:
            publish_to_jdbc(store.read(name), settings.jdbc_url, name)


def _default_settings(
    spark: SparkSession, data_dir: str, output_dir: str | None, job_name: str
) -> Settings:
    return Settings(
        data_dir,
        output_dir or new_output_dir(spark, job_name),
        fixed_addresses=bool(output_dir),
    )


def monthly_sales_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on a month's landing files, publish all outputs and return the summary."""
    settings = _default_settings(spark, data_dir, output_dir, "monthly_sales_run")
    return cast_decimals_to_double(run_sales(spark, settings).read(SUMMARY_TABLE))


def monthly_orders_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a month's rejects and order table, tolerating missing values and nonstandard dates."""
    settings = _default_settings(spark, data_dir, output_dir, "monthly_orders_run")
    return cast_decimals_to_double(run_orders(spark, settings).read(ORDER_TABLE))


def monthly_orders_run_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the monthly orders pipeline and return the input and output row counts for each of its four stages."""
    return run_orders(
        spark, _default_settings(spark, data_dir, output_dir, "monthly_orders_run")
    ).read(STAGE_COUNTS)
