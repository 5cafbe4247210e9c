"""Estimate the refund reserve for recent weeks' revenue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import week_start
from tillroll.functions.money import (
    TOTAL_TYPE,
    cast_decimals_to_double,
    null_to_zero,
    round_money,
)
from tillroll.plans.steps.orders import whole_orders
from tillroll.plans.steps.refunds import clean_refunds, join_refund_days
from tillroll.plans.steps.sales import sum_columns
from tillroll.sources.tables import read_tables

DEVELOPMENT_WEEKS = 13


def project_refunds(
    records: DataFrame,
    refunds: DataFrame,
    closing: date,
    weeks: int = DEVELOPMENT_WEEKS,
) -> DataFrame:
    """Return the known and expected future refunds per order week, for orders placed before ``closing``.

    Uses the additive method of claims reserving. The rate at a lag of n days is the refunds at that lag divided by
    the gross of all order dates old enough to observe it, and is applied to the gross of more recent dates.
    Lags of up to ``weeks`` weeks are projected. ``later_refunds_eur`` holds the actual subsequent refunds
    available in the data; it is not used in the projection.
    """
    valid_refunds = clean_refunds(refunds).dropna(subset=["amount", "refund_time"])
    joined = join_refund_days(
        whole_orders(records).filter(F.col("order_date") < closing), valid_refunds
    )
    lag_totals = joined.groupBy(
        "order_date",
        F.greatest(F.datediff("refund_date", "order_date"), F.lit(0)).alias("lag"),
    ).agg(
        *sum_columns("refunds"),
        F.sum(F.when(F.col("is_first_row"), F.col("gross"))).alias("gross"),
    )
    is_known = F.date_add("order_date", "lag") < closing
    lag_window = Window.partitionBy("lag")
    daily_totals = lag_totals.groupBy("order_date").agg(
        *sum_columns("gross"),
        F.map_from_entries(
            F.collect_list(F.when(is_known, F.struct("lag", "refunds")))
        ).alias("known_by_lag"),
        F.sum(F.when(is_known, F.col("refunds"))).alias("known"),
        F.sum(F.when(~is_known, F.col("refunds"))).alias("later"),
    )
    # Generate every lag for every order date, so dates with no refunds at a lag still count towards its exposure.
    grid = daily_totals.withColumn(
        "lag", F.explode(F.sequence(F.lit(0), F.lit(7 * weeks)))
    )
    known_refunds = F.sum(F.try_element_at("known_by_lag", "lag")).over(lag_window)
    exposure = F.sum(F.when(is_known, F.col("gross"))).over(lag_window)
    is_first_lag = F.col("lag") == 0
    amounts = {
        "gross_eur": F.when(is_first_lag, F.col("gross")),
        "known_refunds_eur": F.when(is_first_lag, F.col("known")),
        "expected_refunds_eur": F.when(
            ~is_known, (F.col("rate") * F.col("gross")).cast(TOTAL_TYPE)
        ),
        "later_refunds_eur": F.when(is_first_lag, F.col("later")),
    }
    return (
        grid.withColumn(
            "rate", F.try_divide(known_refunds.cast("double"), exposure.cast("double"))
        )
        .groupBy(week_start(F.col("order_date")).alias("order_week"))
        .agg(
            *[
                round_money(null_to_zero(F.sum(amount))).alias(name)
                for name, amount in amounts.items()
            ]
        )
    )


def refund_reserve(
    spark: SparkSession, data_dir: str, closing: date = date(2025, 6, 1)
) -> DataFrame:
    """Estimate the outstanding refunds for each order week as of a closing date."""
    return cast_decimals_to_double(
        project_refunds(
            *read_tables(spark, data_dir, "order_records", "refund_records"), closing
        )
    )
