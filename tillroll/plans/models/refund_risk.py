"""Predict each order's refund probability, as an early warning for net revenue."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import seconds_between
from tillroll.functions.items import filter_valid_items
from tillroll.functions.money import null_to_zero
from tillroll.operators.balance import join_lookup
from tillroll.plans.models.logistic import fit_probability
from tillroll.plans.steps.orders import whole_orders
from tillroll.plans.steps.refunds import REFUND_WINDOW_SECONDS, clean_refunds
from tillroll.settings import month_bounds
from tillroll.sources.tables import read_tables
from tillroll.workspace import materialize

# Target-encoded keys and their smoothing priors: the order count at which a key's own refund rate gets 50% weight.
_PRIOR_ORDERS_BY_KEY = {"customer_id": 20, "lead_sku": 50}


def labelled_orders(records: DataFrame, refunds: DataFrame) -> DataFrame:
    """Return the orders that have a timestamp, labelled ``refunded`` if a refund followed within 30 days."""
    first_sku = F.get(filter_valid_items(F.col("items")), 0)["sku"]
    orders = whole_orders(records.withColumn("lead_sku", first_sku)).dropna(
        subset="order_time"
    )
    # The refund window is longer than a day, so checking each day's first and last refund is sufficient.
    refund_days = (
        clean_refunds(refunds)
        .filter("order_id IS NOT NULL AND amount < 0 AND refund_time IS NOT NULL")
        .groupBy("order_id", F.col("refund_time").cast("date"))
        .agg(F.min("refund_time").alias("first"), F.max("refund_time").alias("last"))
    )
    first_lag, last_lag = (
        seconds_between(F.col("order_time"), F.col(name)) for name in ("first", "last")
    )
    in_window = first_lag.between(0, REFUND_WINDOW_SECONDS) | last_lag.between(
        0, REFUND_WINDOW_SECONDS
    )
    return (
        orders.join(refund_days, "order_id", "left")
        .withColumn("gross", F.col("gross").cast("double"))
        .groupBy(
            "order_id",
            "order_date",
            "channel",
            "line_count",
            "gross",
            *_PRIOR_ORDERS_BY_KEY,
        )
        .agg((F.count_if(in_window) > 0).alias("refunded"))
    )


def score_refund_risk(
    records: DataFrame, refunds: DataFrame, train_before: date, month: str
) -> DataFrame:
    """Train on orders before ``train_before`` and predict a ``refund_probability`` for each order in a later month.

    The features are the order's value, line count and channel, and the refund rates of other training orders with
    the same customer or first product. Refunds more than 30 days after ``train_before`` do not affect the model.
    """
    is_training = F.col("order_date") < train_before
    is_scored = F.col("order_date").between(*month_bounds(month))
    orders = materialize(
        labelled_orders(records, refunds).filter(is_training | is_scored)
    )
    features = [F.log1p(F.greatest("gross", F.lit(0))), F.log("line_count")]
    features += [
        F.col("channel").eqNullSafe(channel).cast("int") for channel in ("app", "web")
    ]
    enriched_orders = orders
    for key, prior_orders in _PRIOR_ORDERS_BY_KEY.items():
        history = (
            orders.filter(is_training)
            .groupBy(key)
            .agg(
                F.count("*").alias(f"{key}_orders"),
                F.count_if("refunded").alias(f"{key}_refunds"),
            )
        )
        enriched_orders = join_lookup(
            enriched_orders, history, key, "left", keys_like=orders
        )
        features += _history_features(key, prior_orders, is_training)
    enriched_orders = materialize(enriched_orders)
    probability = fit_probability(
        enriched_orders.filter(is_training), features, "refunded"
    )
    return enriched_orders.filter(is_scored).select(
        "order_id", "refunded", probability.alias("refund_probability")
    )


def _history_features(key: str, prior_orders: int, is_training: Column) -> list[Column]:
    """Return a smoothed refund rate and its weight, using leave-one-out counts for training orders."""
    is_in_history = is_training & F.col(key).isNotNull()
    order_count = null_to_zero(f"{key}_orders") - is_in_history.cast("int")
    refund_count = null_to_zero(f"{key}_refunds") - (
        is_in_history & F.col("refunded")
    ).cast("int")
    return [
        refund_count / (order_count + prior_orders),
        order_count / (order_count + prior_orders),
    ]


def refund_risk_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2025, 5, 1),
    month: str = "2025-06",
) -> DataFrame:
    """Score a month's orders for refund risk, alongside the actual outcomes."""
    return score_refund_risk(
        *read_tables(spark, data_dir, "order_records", "refund_records"),
        train_before,
        month,
    )
