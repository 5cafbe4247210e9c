"""Input completeness audits: missing daily order files and buyers excluded by the customer table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_order_file_date, parse_date
from tillroll.functions.money import cast_decimals_to_double, null_to_zero, round_money
from tillroll.plans.steps.customers import customer_row_counts
from tillroll.plans.steps.orders import deduplicate_orders
from tillroll.plans.steps.sales import has_summary_keys
from tillroll.sources.tables import read_table, read_tables
from tillroll.workspace import materialize


def file_calendar(records: DataFrame) -> DataFrame:
    """Return one row per day from the first daily file to the last.

    ``file_records`` counts the records in the day's file, and ``dated_records`` those dated that day in any daily
    file. A day without a file is ``covered_elsewhere`` if other files contain records for it, otherwise ``missing``.
    """
    per_file = records.groupBy(
        "source_file", parse_date(F.col("created_at")).alias("order_date")
    ).count()
    file_date = parse_order_file_date(F.col("source_file"))
    counts = materialize(
        per_file.withColumn("file_date", file_date).dropna(subset="file_date")
    )
    date_spine = counts.agg(
        F.sequence(F.min("file_date"), F.max("file_date")).alias("days")
    )
    by_file_date = counts.groupBy(F.col("file_date").alias("date")).agg(
        F.sum("count").alias("file_records")
    )
    by_order_date = counts.groupBy(F.col("order_date").alias("date")).agg(
        F.sum("count").alias("dated_records")
    )
    calendar = (
        date_spine.select(F.explode("days").alias("date"))
        .join(by_file_date, "date", "left")
        .join(by_order_date, "date", "left")
    )
    status = (
        F.when(F.col("file_records") > 0, "delivered")
        .when(F.col("dated_records") > 0, "covered_elsewhere")
        .otherwise("missing")
    )
    return calendar.fillna(0).withColumn("status", status)


def excluded_buyers(
    records: DataFrame, customers: DataFrame, customer_refresh: DataFrame
) -> DataFrame:
    """Return the buyers excluded from sales only by the customer table, with the ``reason`` and their gross revenue.

    ``restored_by_refresh`` indicates whether the next customer export would add their orders to the summary.
    """
    buyers = (
        deduplicate_orders(records)
        .filter(has_summary_keys())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders_count"),
            round_money(F.sum("gross")).alias("gross_eur"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    reason = (
        F.when(F.isnull("listed_rows"), "unknown_customer")
        .when(F.col("active_rows") == 0, "inactive_customer")
        .when(F.col("reported_rows") == 0, "no_city")
    )
    joined = buyers.join(customer_row_counts(customers), "customer_id", "left")
    excluded = joined.select(*buyers.columns, reason.alias("reason")).dropna(
        subset="reason"
    )
    return excluded.join(
        customer_row_counts(customer_refresh), "customer_id", "left"
    ).select(
        *excluded.columns,
        (null_to_zero("reported_rows") > 0).alias("restored_by_refresh")
    )


def order_file_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing daily order files, which a run skips silently, and whether other files cover those days."""
    return file_calendar(read_table(spark, data_dir, "order_records"))


def excluded_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers whose paid orders are excluded from the summary, to help correct the customer table."""
    inputs = read_tables(
        spark, data_dir, "order_records", "customer_records", "customer_refresh"
    )
    return cast_decimals_to_double(excluded_buyers(*inputs))
