"""Predict the probability of a repeat purchase within a month, for targeting win-back campaigns."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.models.logistic import fit_probability
from tillroll.plans.steps.orders import customer_orders
from tillroll.settings import month_bounds
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize

_RECENT_DAYS = (30, 90)


def score_repeat_purchases(records: DataFrame, month: str) -> DataFrame:
    """Predict the ``repeat_probability`` of ordering in ``month`` for every customer with an earlier order.

    The model is trained on the previous month's snapshot, so no data leaks from the target month.
    """
    month_start, month_end = month_bounds(month)
    prev_month_end = month_start - timedelta(days=1)
    snapshots = F.array(
        _customer_snapshot(prev_month_end.replace(day=1), prev_month_end),
        _customer_snapshot(month_start, month_end),
    )
    per_customer = (
        customer_orders(records)
        .groupBy("customer_id")
        .agg(snapshots.alias("snapshots"))
    )
    examples = materialize(
        per_customer.select("customer_id", F.inline("snapshots")).filter(
            "past_orders > 0"
        )
    )
    feature_cols = (
        "past_orders",
        "recency_days",
        "tenure_days",
        *[f"orders_{days}d" for days in _RECENT_DAYS],
    )
    probability = fit_probability(
        examples.filter(F.col("as_of") < month_start),
        [F.log1p(c) for c in feature_cols],
        "ordered_again",
    )
    return examples.filter(F.col("as_of") == month_start).select(
        "customer_id",
        "past_orders",
        "recency_days",
        "ordered_again",
        probability.alias("repeat_probability"),
    )


def _customer_snapshot(start: date, end: date) -> Column:
    """Aggregate a customer's features before ``start`` and label whether they ordered from ``start`` to ``end``."""
    age = F.when(F.col("order_date") < start, F.datediff(F.lit(start), "order_date"))
    return F.struct(
        F.lit(start).alias("as_of"),
        F.count(age).alias("past_orders"),
        F.min(age).alias("recency_days"),
        F.max(age).alias("tenure_days"),
        *[F.count_if(age <= days).alias(f"orders_{days}d") for days in _RECENT_DAYS],
        F.bool_or(F.col("order_date").between(start, end)).alias("ordered_again"),
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, month: str = "2025-06"
) -> DataFrame:
    """Predict which existing customers order in a month, alongside the actual outcomes."""
    return score_repeat_purchases(read_table(spark, data_dir, "order_records"), month)
