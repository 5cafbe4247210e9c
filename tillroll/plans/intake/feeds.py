"""Parse the JSON order payload feed and union it with the order file records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.balance import repartition_for_parallelism
from tillroll.operators.lines import item_lines
from tillroll.operators.unions import union_by_name
from tillroll.schemas import ORDER_FIELDS, PAYLOAD_ORDER
from tillroll.sources.order_json import parse_records
from tillroll.sources.tables import read_table


def parse_payload_orders(payloads: DataFrame) -> DataFrame:
    """Parse each payload into one row with an ``is_good`` flag and the order fields. The order ID is an integer."""
    return parse_records(
        repartition_for_parallelism(payloads, "payload_id"), "payload", PAYLOAD_ORDER
    )


def union_feeds(records: DataFrame, payloads: DataFrame) -> DataFrame:
    """Union the file records with the valid payloads. Integer IDs become strings, and payloads have a null channel."""
    file_orders = records.withColumn("feed", F.lit("files"))
    payload_orders = (
        parse_payload_orders(payloads)
        .filter("is_good")
        .withColumn("feed", F.lit("payloads"))
    )
    combined = union_by_name([file_orders, payload_orders])
    return combined.select(
        "feed", *ORDER_FIELDS, F.array_size("items").alias("item_count")
    )


def parse_order_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON order payloads into one row per item, flagging invalid payloads."""
    return item_lines(
        parse_payload_orders(read_table(spark, data_dir, "order_payloads")),
        keep_empty=True,
    )


def union_order_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the orders from the daily files and the payload feed under a common schema."""
    return union_feeds(
        read_table(spark, data_dir, "order_records"),
        read_table(spark, data_dir, "order_payloads"),
    )
