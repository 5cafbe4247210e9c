"""Customer transformations. Customer ids are not unique, so an order joins to every matching row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.errors import DataQualityError
from tillroll.functions.flags import to_flag
from tillroll.operators.balance import join_lookup
from tillroll.settings import DEFAULT_RULES, Rules

_MAX_ERROR_EXAMPLES = 5


def clean_customers(customers: DataFrame) -> DataFrame:
    """Cast ``customer_id`` and ``city`` to string and ``is_active`` to boolean, keeping all rows."""
    return customers.select(
        F.col("customer_id").cast("string"),
        F.col("city").cast("string"),
        to_flag(F.col("is_active"), customers.schema["is_active"].dataType).alias(
            "is_active"
        ),
    )


def eligible_customers(customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return ``customer_id`` and ``city`` for the customer rows eligible to join to orders."""
    df = clean_customers(customers)
    return (df.filter("is_active") if rules.exclude_inactive_customers else df).select(
        "customer_id", "city"
    )


def join_customers(
    orders: DataFrame,
    customers: DataFrame,
    rules: Rules = DEFAULT_RULES,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join each order to its eligible customer rows to add ``city``. Skewed keys are spread across tasks."""
    return join_lookup(
        orders, eligible_customers(customers, rules), "customer_id", keys_like=keys_like
    )


def customer_cities(customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per customer and reporting city, with the eligible row count as ``listed``."""
    eligible = eligible_customers(customers, rules).filter("customer_id IS NOT NULL")
    if rules.drop_null_keys:
        eligible = eligible.filter("city IS NOT NULL")
    return eligible.groupBy("customer_id", "city").agg(F.count("*").alias("listed"))


def customer_row_counts(
    customers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count ``listed_rows``, ``active_rows`` and ``reported_rows`` (a subset of the active rows) per customer id."""
    is_active = F.col("is_active") | F.lit(not rules.exclude_inactive_customers)
    has_city = F.col("city").isNotNull() | F.lit(not rules.drop_null_keys)
    return (
        clean_customers(customers)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("listed_rows"),
            F.count_if(is_active).alias("active_rows"),
            F.count_if(is_active & has_city).alias("reported_rows"),
        )
    )


def require_unique_customers(customers: DataFrame) -> None:
    """Raise ``DataQualityError`` if any customer id is duplicated."""
    duplicate_ids = (
        customer_row_counts(customers).filter("listed_rows > 1").select("customer_id")
    )
    if examples := [
        customer_id for (customer_id,) in duplicate_ids.take(_MAX_ERROR_EXAMPLES)
    ]:
        raise DataQualityError(
            f"customer ids are listed more than once, for example {examples}"
        )
