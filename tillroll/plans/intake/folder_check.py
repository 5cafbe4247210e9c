"""Validate input folders before a monthly run, using file names only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import file_name, folder_name
from tillroll.settings import (
    CUSTOMERS_FILE,
    DEFAULT_MONTH,
    ORDERS_PATTERN,
    REFUNDS_FILE,
    month_bounds,
)
from tillroll.sources.landing import Landing, open_landing
from tillroll.sources.order_json import get_daily_file_names


def check_folders(
    landing: Landing,
    month: str = DEFAULT_MONTH,
    customers_file: str = CUSTOMERS_FILE,
    refunds_file: str = REFUNDS_FILE,
    orders_pattern: str = ORDERS_PATTERN,
) -> DataFrame:
    """Report each folder's available sources, its missing days of the month, and whether it is ``runnable``."""
    names_by_day = get_daily_file_names(*month_bounds(month), orders_pattern)
    all_days = F.lit([f"{day:%d}" for day in names_by_day])
    name = file_name(F.col("path"))
    files = landing.paths("*").select(
        folder_name(F.col("path")).alias("folder"),
        (name == customers_file).alias("is_customers"),
        (name == refunds_file).alias("is_refunds"),
        F.try_element_at(
            F.map_from_arrays(F.lit(list(names_by_day.values())), all_days), name
        ).alias("day"),
    )
    folders = files.groupBy("folder").agg(
        F.bool_or("is_customers").alias("has_customers"),
        F.bool_or("is_refunds").alias("has_refunds"),
        F.count("day").alias("daily_files"),
        F.array_join(F.array_except(all_days, F.collect_set("day")), ",").alias(
            "missing_days"
        ),
        F.count_if(
            F.isnull("day") & ~F.col("is_customers") & ~F.col("is_refunds")
        ).alias("ignored_files"),
    )
    return folders.withColumn(
        "runnable", F.col("has_customers") & (F.col("daily_files") > 0)
    )


def input_folder_check(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Check each input folder for the sources and daily files that a monthly run requires."""
    return check_folders(open_landing(spark, data_dir), month)
