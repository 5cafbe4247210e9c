"""Monthly sales summaries for multiple shops, aggregated independently in a single job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import cast_decimals_to_double
from tillroll.functions.text import folder_name
from tillroll.plans.steps.customers import customer_cities
from tillroll.plans.steps.orders import deduplicate_orders
from tillroll.plans.steps.refunds import join_refunds
from tillroll.plans.steps.sales import (
    customer_days,
    join_customer_cities,
    summary_measures,
)
from tillroll.schemas import SUMMARY_KEYS
from tillroll.settings import DEFAULT_MONTH, month_bounds
from tillroll.sources.csv_files import scan_customers, scan_refunds
from tillroll.sources.landing import Landing, LandingArchive, open_landing
from tillroll.sources.order_json import good_records, scan_daily_range
from tillroll.sources.tables import read_table


def summaries_by_shop(
    records: DataFrame, customers: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Build the daily summary per ``shop``, taken from the folder name of each row's ``source_file``.

    Equivalent to running each folder separately. Ids are scoped to their shop, so deduplication and the
    customer and refund joins never match across shops that share an order or customer id.
    """
    orders = deduplicate_orders(
        _prefix_ids_with_shop(records, "order_id", "customer_id")
    )
    customer_totals = customer_days(
        join_refunds(orders, _prefix_ids_with_shop(refunds, "order_id")), by=["shop"]
    )
    sales = join_customer_cities(
        customer_totals,
        customer_cities(_prefix_ids_with_shop(customers, "customer_id")),
    )
    return sales.groupBy("shop", *SUMMARY_KEYS).agg(*summary_measures())


def _prefix_ids_with_shop(df: DataFrame, *id_columns: str) -> DataFrame:
    """Prefix each id with the shop name, length-prefixed to prevent collisions. Null ids stay null."""
    prefix = F.concat(F.length("shop").cast("string"), F.lit(":"), "shop")
    with_shop = df.withColumn("shop", folder_name(F.col("source_file")))
    return with_shop.withColumns({name: F.concat(prefix, name) for name in id_columns})


def _monthly_shop_summaries(landing: Landing, month: str) -> DataFrame:
    customers = scan_customers(landing)
    records = good_records(scan_daily_range(landing, *month_bounds(month)))
    return cast_decimals_to_double(
        summaries_by_shop(records, customers, scan_refunds(landing))
    )


def shop_daily_sales(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Summarize a month of landing files per shop folder in a single job."""
    return _monthly_shop_summaries(open_landing(spark, data_dir), month)


def franchise_daily_sales(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Summarize a month per franchise shop. Order and customer ids overlap, as each shop starts at 1."""
    return _monthly_shop_summaries(
        LandingArchive(read_table(spark, data_dir, "franchise_files")), month
    )
