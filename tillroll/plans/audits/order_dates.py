"""Find order timestamps that would fail a run with strict date parsing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import day_key, lenient_date, parse_date
from tillroll.schemas import RECORD_KEY
from tillroll.sources.tables import read_table


def compare_date_parsing(records: DataFrame) -> DataFrame:
    """Parse each record's date strictly and leniently, with a ``verdict``: missing, strict, lenient or unreadable."""
    created_at = F.col("created_at")
    strict_date = F.col("strict_date")
    parse_status = (
        F.when(created_at.isNull(), "missing")
        .when(strict_date.isNotNull(), "strict")
        .when(F.col("lenient_date").isNotNull(), "lenient")
        .otherwise("unreadable")
    )
    return (
        records.select(
            *RECORD_KEY, created_at, parse_date(created_at).alias("strict_date")
        )
        .withColumn("lenient_date", F.coalesce(strict_date, lenient_date(created_at)))
        .withColumns({"day_key": day_key(strict_date), "verdict": parse_status})
    )


def order_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which order timestamps require lenient parsing. Run this before enabling ``strict_dates``."""
    return compare_date_parsing(read_table(spark, data_dir, "order_records"))
