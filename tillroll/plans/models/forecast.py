"""Forecast daily order counts per city."""

from datetime import date
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import null_to_zero
from tillroll.plans.steps.orders import deduplicate_orders
from tillroll.plans.steps.sales import daily_city_orders
from tillroll.sources.tables import read_tables
from tillroll.workspace import materialize

BASELINE_DAYS = 28
RHYTHM_DAYS = 56
TREND_DAYS = 28
SHARE_HALF_LIFE_DAYS = 45


def forecast_orders(daily_orders: DataFrame, start: date, days: int) -> DataFrame:
    """Return the forecast, a 28-day mean baseline and the actual orders per city and day from ``start``.

    Most cities have too few orders to estimate their own seasonality, so the forecast is top-down: the shop's total
    is forecast first, then allocated by each city's recent share. Only rows before ``start`` are used for training.
    """
    age = F.col("age")
    order_count = F.col("orders_count")
    history = daily_orders.withColumn("age", F.datediff(F.lit(start), "date")).filter(
        age > 0
    )
    totals = history.groupBy("age").agg(F.sum(order_count).alias("day_total"))
    recent_totals = dict(totals.filter(age <= RHYTHM_DAYS).collect())
    # Downweight high-volume days so they influence the city shares no more than a typical day.
    damping = F.least(
        F.lit(1.0), median(recent_totals.values() or [1]) / F.col("day_total")
    )
    day_weights = totals.select(
        "age", (damping * F.pow(0.5, age / SHARE_HALF_LIFE_DAYS)).alias("day_weight")
    )
    cities = (
        history.join(day_weights, "age")
        .groupBy("city")
        .agg(
            F.sum(order_count * F.col("day_weight")).alias("weight"),
            (
                null_to_zero(F.sum(F.when(age <= BASELINE_DAYS, order_count)))
                / BASELINE_DAYS
            ).alias("baseline_orders"),
        )
    )
    horizon = cities.select(
        "*",
        F.posexplode(F.lit(project_totals(recent_totals, days))).alias(
            "ahead", "total"
        ),
    )
    expected_orders = F.col("total") * F.try_divide(
        "weight", cities.agg(F.sum("weight")).scalar()
    )
    return (
        horizon.withColumn("date", F.date_add(F.lit(start), "ahead"))
        .join(daily_orders.filter(F.col("date") >= start), ["city", "date"], "left")
        .select(
            "city",
            "date",
            null_to_zero(order_count).alias("actual_orders"),
            "baseline_orders",
            _poisson_median(expected_orders).alias("forecast_orders"),
        )
    )


def project_totals(totals_by_age: dict[int, int], days: int) -> list[float]:
    """Extrapolate a daily series keyed by age in days (1 is yesterday), starting today.

    Each forecast is the median of past values for the same weekday, scaled by the median growth rate. Medians make
    the forecast robust to outliers such as promotions and outages.
    """
    series = {
        age: totals_by_age.get(age, 0)
        for age in range(1, max(totals_by_age, default=1) + 1)
    }
    pairs = [(total, series.get(age + TREND_DAYS)) for age, total in series.items()]
    ratios = [later / earlier for later, earlier in pairs if later and earlier]
    growth = (
        median(ratios) ** (1 / TREND_DAYS) if len(ratios) >= TREND_DAYS // 2 else 1.0
    )
    projected = []
    for days_ahead in range(days):
        ages = [age for age in series if (age + days_ahead) % 7 == 0] or list(series)
        projected.append(
            median(series[age] * growth ** (age + days_ahead) for age in ages)
        )
    return projected


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median, the integer order count that minimizes the expected absolute error."""
    return (
        F.when(mean > 0.5, F.floor(mean + 1 / 3 - F.try_divide(F.lit(0.02), mean)))
        .otherwise(0)
        .cast("double")
    )


def daily_sales_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 6, 17), days: int = 14
) -> DataFrame:
    """Forecast each city's daily orders (two weeks ahead by default), alongside the held-out actuals."""
    records, customers = read_tables(
        spark, data_dir, "order_records", "customer_records"
    )
    return forecast_orders(
        materialize(daily_city_orders(deduplicate_orders(records), customers)),
        start,
        days,
    )
