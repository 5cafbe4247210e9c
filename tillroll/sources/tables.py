"""Readers for the input tables in a data directory, each a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import INPUT_TABLES

MAX_BATCH_BYTES = 64 << 30
# By default Spark ignores files over a week older than the newest one, which could skip files moved in later.
_UNLIMITED_FILE_AGE = "365000d"


def read_table(
    spark: SparkSession, data_dir: str, name: str, as_stored: bool = False
) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if ``as_stored`` is set."""
    reader = spark.read if as_stored else spark.read.schema(INPUT_TABLES[name])
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables with their declared schemas."""
    return [read_table(spark, data_dir, name) for name in names]


def read_sales_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the order, customer and refund tables, in that order."""
    return read_tables(
        spark, data_dir, "order_records", "customer_records", "refund_records"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, limiting each micro-batch by size or file count."""
    batch_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    reader = spark.readStream.schema(INPUT_TABLES[name]).options(
        maxFileAge=_UNLIMITED_FILE_AGE, **batch_limit
    )
    # The file source requires a directory or glob. The braces make a glob, which also matches single-file tables.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
