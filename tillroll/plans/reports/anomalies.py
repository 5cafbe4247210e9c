"""Anomaly detection on daily order counts per city, compared with the same weekday in recent weeks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.steps.orders import deduplicate_orders
from tillroll.plans.steps.sales import daily_city_orders
from tillroll.sources.tables import read_tables
from tillroll.workspace import materialize

BASELINE_WEEKS = 5
THRESHOLD_STDDEVS = 3


def detect_daily_anomalies(daily_counts: DataFrame) -> DataFrame:
    """Return a ``baseline`` and a ``verdict`` (spike, drop or normal) for each date and city in ``daily_counts``.

    The baseline is the median of the same weekday over the previous five weeks; days without sales count as zero.
    A day is anomalous if it deviates by more than both three Poisson standard deviations and half the baseline.
    Only dates with sales in at least one city and five weeks of prior history are evaluated.
    """
    lags = range(BASELINE_WEEKS + 1)
    # Shift each count forward to the dates whose baseline uses it. This also creates rows for days without sales.
    exploded = daily_counts.withColumn("age", F.explode(F.lit(list(lags))))
    shifted = exploded.withColumn("date", F.date_add("date", F.col("age") * 7))
    current, *previous = [
        F.sum(F.when(F.col("age") == lag, F.col("orders_count")).otherwise(0))
        for lag in lags
    ]
    with_baseline = shifted.groupBy("date", "city").agg(
        current.alias("orders_count"),
        F.sort_array(F.array(*previous))[BASELINE_WEEKS // 2].alias("baseline"),
    )
    first_eligible_date = daily_counts.agg(
        F.date_add(F.min("date"), 7 * BASELINE_WEEKS)
    ).scalar()
    eligible_dates = (
        daily_counts.select("date")
        .distinct()
        .filter(F.col("date") >= first_eligible_date)
    )
    baseline = F.col("baseline")
    deviation = F.col("orders_count") - baseline
    is_anomaly = (F.pow(deviation, 2) > THRESHOLD_STDDEVS**2 * (baseline + 1)) & (
        2 * F.abs(deviation) > baseline
    )
    return (
        with_baseline.filter("orders_count > 0 OR baseline > 0")
        .join(eligible_dates, "date", "left_semi")
        .withColumn(
            "verdict",
            F.when(~is_anomaly, "normal")
            .when(deviation > 0, "spike")
            .otherwise("drop"),
        )
    )


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely outages and promotions: days that deviate sharply from a city's baseline for that weekday."""
    records, customers = read_tables(
        spark, data_dir, "order_records", "customer_records"
    )
    return detect_daily_anomalies(
        materialize(daily_city_orders(deduplicate_orders(records), customers))
    )
