"""Price quality checks on paid order lines, by product. Records are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import (
    price_to_decimal,
    is_negative_price,
    is_positive_price,
    is_priced,
    is_valid_price,
    line_gross,
    cast_decimals_to_double,
    null_to_zero,
    round_money,
)
from tillroll.operators.balance import join_lookup
from tillroll.operators.lines import filter_status, item_lines
from tillroll.operators.median import lower_medians
from tillroll.schemas import RECORD_KEY
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize

OUTLIER_FACTOR = 5
MIN_LINES_FOR_MEDIAN = 5


def _paid_lines(records: DataFrame) -> DataFrame:
    return item_lines(filter_status(records)).withColumnsRenamed(
        {"item_sku": "sku", "item_unit_price": "unit_price"}
    )


def reject_rates(records: DataFrame) -> DataFrame:
    """Count total, rejected, unpriced and free lines and sum the rejected value per SKU, including the null SKU."""
    price = F.col("unit_price")
    is_rejected = is_negative_price(price)
    rejected_value = F.sum(F.when(is_rejected, line_gross(F.col("item_qty"), price)))
    return (
        _paid_lines(records)
        .groupBy("sku")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_rejected).alias("rejected_lines"),
            (F.count("*") - F.count_if(is_priced(price))).alias("unpriced_lines"),
            F.count_if(is_valid_price(price) & ~is_positive_price(price)).alias(
                "free_lines"
            ),
            (F.count_if(is_rejected) / F.count("*")).alias("reject_rate"),
            F.count_distinct(F.when(is_rejected, F.col("order_id"))).alias(
                "orders_affected"
            ),
            round_money(null_to_zero(rejected_value)).alias("rejected_eur"),
        )
    )


def price_outliers(
    records: DataFrame,
    factor: int = OUTLIER_FACTOR,
    min_lines: int = MIN_LINES_FOR_MEDIAN,
) -> DataFrame:
    """Return positively priced lines at least ``factor`` times above or below their product's exact median price."""
    lines = _paid_lines(records).filter(
        F.col("sku").isNotNull() & is_positive_price(F.col("unit_price"))
    )
    histogram = materialize(lines.groupBy("sku", "unit_price").count())
    medians = lower_medians(histogram, "sku", "unit_price", "count").filter(
        F.col("n") >= min_lines
    )
    median_prices = materialize(
        medians.select("sku", price_to_decimal(F.col("median")).alias("median_price"))
    )
    price = price_to_decimal(F.col("unit_price"))
    median = F.col("median_price")
    direction = F.when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    return (
        join_lookup(lines, median_prices, "sku")
        .select(
            *RECORD_KEY,
            "item_pos",
            "order_id",
            "sku",
            "unit_price",
            median,
            direction.alias("direction")
        )
        .dropna(subset="direction")
    )


def reject_rate_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative, missing and zero prices per product to find faulty catalog entries."""
    return cast_decimals_to_double(
        reject_rates(read_table(spark, data_dir, "order_records"))
    )


def price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely decimal point errors: prices at least five times above or below the product's median."""
    return cast_decimals_to_double(
        price_outliers(read_table(spark, data_dir, "order_records"))
    )
