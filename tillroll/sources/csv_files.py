"""Readers for landing CSV files, where column order and extra columns vary between files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import is_decimal_number, is_integer
from tillroll.operators.unions import deduplicate_column_names
from tillroll.schemas import CUSTOMER, REFUND
from tillroll.settings import COMMA_CSV, CUSTOMERS_FILE, REFUNDS_FILE, CsvFormat
from tillroll.sources.landing import Landing, require_file


def scan_csv(
    landing: Landing, pattern: str, columns: Sequence[str], csv: CsvFormat = COMMA_CSV
) -> DataFrame:
    """Return ``source_file`` and the given columns for every data record, as untrimmed strings.

    Columns are resolved by exact name against each file's header. Empty cells, missing cells and missing
    columns are null. The result is empty if no file matches, which allows a source to be optional.
    """
    rows_df = landing.csv_rows(pattern, csv).filter("is_data")
    return rows_df.select(
        F.col("path").alias("source_file"),
        *(_get_cell(name).alias(name) for name in columns)
    )


def _get_cell(name: str) -> Column:
    return F.get("cells", F.array_position("header", name).cast("int") - 1)


def scan_customers(
    landing: Landing, name: str = CUSTOMERS_FILE, csv: CsvFormat = COMMA_CSV
) -> DataFrame:
    """Read all customer files. At least one is required, since no order can be counted without customers."""
    require_file(landing, "customers", name)
    return scan_csv(landing, name, CUSTOMER.names, csv)


def scan_refunds(
    landing: Landing, name: str = REFUNDS_FILE, csv: CsvFormat = COMMA_CSV
) -> DataFrame:
    """Read all refund files, returning an empty DataFrame if there are none."""
    return scan_csv(landing, name, REFUND.names, csv)


def inferred_type(cell: Column) -> Column:
    """Aggregate to the first of ``bigint``, ``double``, ``boolean`` and ``string`` that fits all non-null values."""
    return (
        F.when(F.bool_and(F.when(cell.isNotNull(), is_integer(cell))), "bigint")
        .when(F.bool_and(is_decimal_number(cell) | (F.trim(cell) == "NaN")), "double")
        .when(F.bool_and(cell.rlike(r"\A *+(?i:true|false) *+\z")), "boolean")
        .otherwise("string")
    )


def describe_csv_columns(
    landing: Landing, pattern: str = "*.csv", csv: CsvFormat = COMMA_CSV
) -> DataFrame:
    """Return one row per file and header column, with its inferred type, row count and non-null count."""
    columns_df = landing.csv_rows(pattern, csv).select(
        "*", F.posexplode("header").alias("position", "column_name")
    )
    cell = F.get("cells", "position")
    return columns_df.groupBy("path", "position", "column_name").agg(
        inferred_type(cell).alias("inferred_type"),
        F.count("cells").alias("data_rows"),
        F.count(cell).alias("filled_cells"),
    )


def scan_csv_inferred(
    landing: Landing, pattern: str, csv: CsvFormat = COMMA_CSV
) -> DataFrame:
    """Read CSV files like ``scan_csv``, taking columns from all headers and inferring types across all files.

    Names that would be ambiguous in Spark, such as ``city`` after ``City``, are deduplicated with an underscore.
    Schema inference requires an extra scan, so prefer explicit columns in routine runs.
    """
    rows_df = landing.csv_rows(pattern, csv)
    cells_df = rows_df.select(F.inline(F.arrays_zip("header", "cells"))).dropna(
        subset="header"
    )
    column_types = dict(
        sorted(cells_df.groupBy("header").agg(inferred_type(F.col("cells"))).collect())
    )
    column_names = deduplicate_column_names(column_types, taken=["source_file"])
    typed_columns = [
        _get_cell(header).cast(data_type).alias(name)
        for (header, data_type), name in zip(column_types.items(), column_names)
    ]
    return rows_df.filter("is_data").select(
        F.col("path").alias("source_file"), *typed_columns
    )
