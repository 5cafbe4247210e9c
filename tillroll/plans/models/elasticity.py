"""Estimate each product's price elasticity of demand from the quantity per order line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import price_to_decimal, is_positive_price
from tillroll.operators.balance import join_lookup
from tillroll.operators.median import lower_medians
from tillroll.plans.steps.orders import sold_items, whole_orders
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize

MIN_LINES = 30
PRICE_RANGE_FACTOR = 2


def price_elasticities(records: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Fit an OLS regression of ln(qty) on ln(price) per product, using prices from half to twice its median.

    Lines are pre-aggregated to one row per product and price, which is sufficient for the median and the fit.
    """
    lines = sold_items(whole_orders(records)).filter(
        (F.col("qty") > 0) & is_positive_price(F.col("unit_price"))
    )
    by_price = lines.groupBy("sku", "unit_price").agg(
        F.count("*").alias("lines"), F.sum(F.log("qty")).alias("log_qty")
    )
    histogram = materialize(by_price)
    medians = materialize(
        lower_medians(histogram, "sku", "unit_price", "lines").filter(
            F.col("n") >= min_lines
        )
    )
    price = price_to_decimal(F.col("unit_price"))
    median = price_to_decimal(F.col("median"))
    prices_in_range = join_lookup(histogram, medians, "sku").filter(
        (price * PRICE_RANGE_FACTOR >= median) & (price <= median * PRICE_RANGE_FACTOR)
    )
    # Normalize prices by the median to keep the sums small and avoid losing precision when subtracting them.
    x = F.log(F.col("unit_price") / F.col("median"))
    weight = F.col("lines")
    y = F.col("log_qty")
    n = F.sum(weight)
    mean_x = F.sum(weight * x) / n
    mean_y = F.sum(y) / n
    slope = F.try_divide(
        F.sum(x * y) / n - mean_x * mean_y, F.sum(weight * x * x) / n - mean_x * mean_x
    )
    fits = prices_in_range.groupBy("sku").agg(
        n.alias("line_count"),
        F.round(slope, 6).alias("elasticity"),
        F.round(mean_y - slope * (mean_x + F.log(F.max("median"))), 6).alias(
            "intercept"
        ),
        (F.min(price) < F.max(price)).alias("price_varies"),
    )
    return fits.filter(F.col("price_varies") & (F.col("line_count") >= min_lines)).drop(
        "price_varies"
    )


def sku_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the price elasticity of every product with enough lines at two or more prices."""
    return price_elasticities(read_table(spark, data_dir, "order_records"))
