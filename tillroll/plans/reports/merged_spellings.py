"""The daily summary with normalized city and channel names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import cast_decimals_to_double
from tillroll.functions.text import is_one_of
from tillroll.operators.balance import join_lookup
from tillroll.plans.customers.city_spellings import spelling_clusters
from tillroll.plans.sales.summary import daily_summary
from tillroll.sources.tables import read_sales_inputs
from tillroll.workspace import materialize

CHANNELS = ("web", "app")


def with_canonical_cities(customers: DataFrame) -> DataFrame:
    """Replace each customer's city with the most frequent spelling in its cluster."""
    lookup = spelling_clusters(customers).select("city", "canonical_city")
    normalized = join_lookup(customers, materialize(lookup), "city", "left").withColumn(
        "city", F.col("canonical_city")
    )
    return normalized.select(*customers.columns)


def with_canonical_channels(records: DataFrame) -> DataFrame:
    """Normalize the case and surrounding whitespace of known channels. Other channels are left unchanged."""
    channel = F.col("channel")
    matches = [F.when(is_one_of(channel, name), name) for name in CHANNELS]
    return records.withColumn("channel", F.coalesce(*matches, channel))


def daily_sales_merged_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary grouped by canonical city and channel instead of by raw spelling."""
    records, customers, refunds = read_sales_inputs(spark, data_dir)
    return cast_decimals_to_double(
        daily_summary(
            with_canonical_channels(records), with_canonical_cities(customers), refunds
        )
    )
