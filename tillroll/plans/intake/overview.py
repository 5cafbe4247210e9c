"""Profile and preview the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.inspect import preview, profile_columns
from tillroll.operators.unions import union_by_position
from tillroll.schemas import ORDER_FIELDS, RECORD_KEY
from tillroll.sources.tables import read_table


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three source tables, with exact null and distinct counts per column."""
    profiles = [
        profile_columns(read_table(spark, data_dir, name, as_stored=True)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("order_records", "customer_records", "refund_records")
    ]
    return union_by_position(profiles)


def orders_preview(spark: SparkSession, data_dir: str, rows: int = 50) -> DataFrame:
    """Return the first order records, sorted deterministically by ID, raw timestamp, file and position."""
    records = read_table(spark, data_dir, "order_records")
    summaries = records.select(
        *ORDER_FIELDS, F.array_size("items").alias("item_count"), *RECORD_KEY
    )
    return preview(summaries, rows, ["order_id", "created_at", *RECORD_KEY])
