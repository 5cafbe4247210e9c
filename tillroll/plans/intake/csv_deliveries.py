"""Read and profile the customer and refund CSV files in the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.flags import to_flag
from tillroll.functions.money import null_to_zero, to_amount
from tillroll.settings import COMMA_CSV, CUSTOMERS_FILE, CsvFormat
from tillroll.sources.csv_files import (
    describe_csv_columns,
    scan_csv_inferred,
    scan_customers,
    scan_refunds,
)
from tillroll.sources.landing import open_landing, require_file


def read_customer_files(
    spark: SparkSession, data_dir: str, csv: CsvFormat = COMMA_CSV
) -> DataFrame:
    """Read all shops' customer files into one DataFrame, with the active flag both raw and parsed as a boolean.

    Fails if no customers file exists.
    """
    customers = scan_customers(
        open_landing(spark, data_dir), csv=csv
    ).withColumnRenamed("is_active", "is_active_raw")
    return customers.withColumn("is_active", to_flag(F.col("is_active_raw")))


def read_customer_files_inferred(
    spark: SparkSession, data_dir: str, csv: CsvFormat = COMMA_CSV
) -> DataFrame:
    """Read the customer files with schema inference, keeping any extra columns that shops add."""
    landing = open_landing(spark, data_dir)
    require_file(landing, "customers", CUSTOMERS_FILE)
    return scan_csv_inferred(landing, CUSTOMERS_FILE, csv)


def read_refund_files(
    spark: SparkSession, data_dir: str, csv: CsvFormat = COMMA_CSV
) -> DataFrame:
    """Read the refund files, with each amount both raw and parsed as a number (zero if unparseable).

    Refunds are optional: the result is empty if no refund file exists.
    """
    raw_amount = F.col("amount")
    amount = null_to_zero(to_amount(raw_amount)).cast("double")
    return scan_refunds(open_landing(spark, data_dir), csv=csv).select(
        "source_file",
        "order_id",
        raw_amount.alias("amount_raw"),
        amount.alias("amount"),
        "created_at",
    )


def infer_csv_types(
    spark: SparkSession, data_dir: str, csv: CsvFormat = COMMA_CSV
) -> DataFrame:
    """Infer the narrowest type of each column in each CSV file; an unexpected ``string`` suggests malformed values."""
    return describe_csv_columns(open_landing(spark, data_dir), csv=csv)
