"""Version history (SCD Type 2) of each daily summary row, as order files and refunds arrived.

Versions are built from deltas rather than daily snapshots. An order's state changes only on days with events for it;
each change retracts the old contribution and adds the new one, and running sums of these deltas give the versions.
Every window runs after aggregating by key and day, so high-volume orders, customers or cities do not cause skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_order_file_date, parse_date
from tillroll.functions.money import cast_decimals_to_double, revenue_columns
from tillroll.plans.incremental.ledger import (
    aggregate_order_balances,
    sales_events,
    sales_contributions,
)
from tillroll.plans.steps.customers import customer_cities
from tillroll.plans.steps.sales import (
    AMOUNTS,
    CUSTOMER_DAY,
    join_customer_cities,
    sum_columns,
)
from tillroll.schemas import SUMMARY_COLUMNS, SUMMARY_COUNTS, SUMMARY_KEYS
from tillroll.sinks.store import Store
from tillroll.sources.tables import read_sales_inputs

VERSIONS_TABLE = "summary_versions"

_MEASURES = ("orders_count", *AMOUNTS)


def summary_versions(
    records: DataFrame, customers: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Return summary row versions with ``valid_from`` and an exclusive ``valid_to``, which is null for current rows.

    A record takes effect on its daily file's date and a refund on its own date. Undated events use the latest date.
    """
    file_dates = (
        records.select("source_file")
        .distinct()
        .select(parse_order_file_date(F.col("source_file")).alias("day"))
    )
    last_day = (
        file_dates.union(refunds.select(parse_date(F.col("created_at"))))
        .agg(F.max("day"))
        .first()[0]
    )
    event_day = F.coalesce(
        parse_order_file_date(F.col("copy.source_file")),
        "refund_date",
        F.lit(last_day).cast("date"),
    )
    events = (
        sales_events(records, refunds)
        .withColumn("day", event_day)
        .filter(F.lit(last_day is not None))
    )

    order_window = _window_by_day(["order_id"])
    states = aggregate_order_balances(events, "day").withColumns(
        {
            "copy": F.min("copy").over(order_window),
            "refunds": F.sum("refunds").over(order_window),
            "until": F.lead("day").over(order_window),
        }
    )
    signs = F.expr(
        "inline(array(struct(day, 1 AS sign), struct(until AS day, -1 AS sign)))"
    )
    deltas = (
        sales_contributions(states, "day", "until")
        .select(*CUSTOMER_DAY, *_MEASURES, signs)
        .dropna(subset="day")
    )
    daily = deltas.groupBy(*CUSTOMER_DAY, "day").agg(
        *(F.sum(F.col(m) * F.col("sign")).alias(m) for m in _MEASURES)
    )

    running_orders = F.sum("orders_count").over(_window_by_day(CUSTOMER_DAY))
    customer_delta = (running_orders > 0).cast("int") - (
        running_orders - F.col("orders_count") > 0
    ).cast("int")
    city_deltas = join_customer_cities(
        daily.withColumn("unique_customers", customer_delta), customer_cities(customers)
    )

    summary_window = _window_by_day(SUMMARY_KEYS)
    measures = ("unique_customers", *_MEASURES)
    totals = city_deltas.groupBy(*SUMMARY_KEYS, "day").agg(*sum_columns(*measures))
    row = F.when(
        F.col("orders_count") > 0,
        F.struct(*SUMMARY_COUNTS, *revenue_columns("gross", "refunds")),
    )
    return (
        totals.withColumns(
            {name: F.sum(name).over(summary_window) for name in measures}
        )
        .withColumn("row", row)
        .withColumn("previous", F.lag("row").over(summary_window))
        .filter("row IS DISTINCT FROM previous")
        .withColumn("valid_to", F.lead("day").over(summary_window))
        .filter("row IS NOT NULL")
        .select(*SUMMARY_KEYS, F.col("day").alias("valid_from"), "valid_to", "row.*")
    )


def _window_by_day(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("day")


def report_as_of(versions: DataFrame, as_of_date: date) -> DataFrame:
    """Return the daily summary as of the end of the given date."""
    is_current = (F.col("valid_from") <= as_of_date) & F.coalesce(
        F.col("valid_to") > as_of_date, F.lit(True)
    )
    return versions.filter(is_current).select(*SUMMARY_COLUMNS)


def summary_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every version of each summary row with its validity interval, for point-in-time queries."""
    store = Store.for_job(spark, output_dir, "summary_version_history")
    return cast_decimals_to_double(
        store.replace(
            VERSIONS_TABLE, summary_versions(*read_sales_inputs(spark, data_dir))
        )
    )
