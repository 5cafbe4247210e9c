"""Read back published CSV exports to verify what downstream consumers will receive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.encodings import charset
from tillroll.functions.text import file_name
from tillroll.schemas import REJECT, SUMMARY_COLUMNS, SUMMARY_COUNTS, SUMMARY_MONEY
from tillroll.settings import COMMA_CSV, SUMMARY_CSV, CsvFormat
from tillroll.sources.records import read_records


def read_rejects(
    spark: SparkSession, paths: Sequence[str], csv: CsvFormat = COMMA_CSV
) -> DataFrame:
    """Read rejected line items exactly as they were written."""
    return _read_csv(spark, paths, REJECT, csv)


def read_summary_csv(
    spark: SparkSession,
    paths: Sequence[str],
    csv: CsvFormat = SUMMARY_CSV,
    columns: Sequence[str] = SUMMARY_COLUMNS,
) -> DataFrame:
    """Read daily or consolidated summary files into a typed DataFrame."""
    column_types = {"date": "date"}
    column_types |= dict.fromkeys(SUMMARY_COUNTS, "bigint") | dict.fromkeys(
        SUMMARY_MONEY, f"decimal(38,{csv.decimals})"
    )
    return _read_csv(
        spark,
        paths,
        ", ".join(f"{name} {column_types.get(name, 'string')}" for name in columns),
        csv,
    )


def read_numbered_records(
    spark: SparkSession, paths: Sequence[str], csv: CsvFormat = SUMMARY_CSV
) -> DataFrame:
    """Read raw CSV records as ``file_name``, ``line_no`` (1-based) and ``line``."""
    return read_records(spark, paths, csv).select(
        file_name(F.col("uri")).alias("file_name"),
        F.col("number").alias("line_no"),
        F.col("record").alias("line"),
    )


def _read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str, csv: CsvFormat
) -> DataFrame:
    # Use a sentinel absent from the data so unquoted empty cells read as null and quoted ones as empty strings.
    null_sentinel = "\ufffenull\uffff"
    return spark.read.csv(
        list(paths),
        schema=schema,
        header=True,
        sep=csv.separator,
        encoding=charset(spark, csv),
        escape='"',
        lineSep="\n",
        multiLine=True,
        nullValue=null_sentinel,
        mode="FAILFAST",
    )
