"""Exports of the consolidated summary in spreadsheet-compatible encodings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.filesystem import Folder
from tillroll.functions.encodings import row_is_encodable
from tillroll.operators.unions import union_by_name
from tillroll.plans.sales.summary import daily_summary
from tillroll.settings import SUMMARY_CSV, CsvFormat
from tillroll.sinks.addresses import export_current_outputs
from tillroll.sinks.csv_exports import (
    CONSOLIDATED_SUMMARY_OUTPUT,
    require_encodable,
    write_summary_csv,
)
from tillroll.sinks.store import Store
from tillroll.sources.records import read_records
from tillroll.sources.tables import read_sales_inputs
from tillroll.workspace import materialize

ENCODING_QUARANTINE_TABLE = "encoding_quarantine"

_EXPORT_FILE_NAME = f"{CONSOLIDATED_SUMMARY_OUTPUT}.csv"
_UTF8_BOM = "\ufeff".encode()


def export_encoded(
    store: Store, summary: DataFrame, encodings: Sequence[str], strict: bool = False
) -> None:
    """Write ``<encoding>/daily_summary_all.csv`` under the store for each encoding, never substituting characters.

    Rows that an encoding cannot represent go to the ``encoding_quarantine`` table instead of that file. With
    ``strict``, they fail the job before any file is modified.
    """
    summary, formats = materialize(summary), [
        CsvFormat(SUMMARY_CSV.separator, encoding) for encoding in encodings
    ]
    for csv in formats if strict else ():
        require_encodable(summary, csv)
    quarantined = [
        summary.filter(~row_is_encodable(summary, csv)).withColumn(
            "encoding", F.lit(csv.encoding)
        )
        for csv in formats
    ]
    store.replace(ENCODING_QUARANTINE_TABLE, union_by_name(quarantined))
    export_current_outputs(store, [ENCODING_QUARANTINE_TABLE])
    for csv in formats:
        encoding_store = Store(
            store.spark, f"{store.location}/_encodings/{csv.encoding}"
        )
        write_summary_csv(
            encoding_store, summary.filter(row_is_encodable(summary, csv)), csv
        )
        export_current_outputs(
            encoding_store,
            [CONSOLIDATED_SUMMARY_OUTPUT],
            f"{store.location}/{csv.encoding}",
        )


def _read_records_as_hex(spark: SparkSession, location: str) -> DataFrame:
    """Read the exported records as hex. Latin-1 preserves every byte, but Spark skips the BOM, so it is added back."""
    folder = Folder(spark, location)
    bom = (
        _UTF8_BOM
        if folder.read_start(_EXPORT_FILE_NAME, len(_UTF8_BOM)) == _UTF8_BOM
        else b""
    )
    prefix = F.when(F.col("number") == 1, F.lit(bom)).otherwise(F.lit(b""))
    line = F.concat(prefix, F.encode("record", "ISO-8859-1"), F.lit(b"\n"))
    records = read_records(
        spark,
        [folder.path(_EXPORT_FILE_NAME)],
        CsvFormat(SUMMARY_CSV.separator, "latin-1"),
    )
    return records.select(
        F.col("number").alias("line_no"), F.hex(line).alias("line_hex")
    )


def encoded_summary_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export the summary as UTF-8 with a BOM and as Windows-1252, and return each record's bytes as hex."""
    store = Store.for_job(spark, output_dir, "encoded_summary_export")
    encodings = ("utf-8-sig", "cp1252")
    export_encoded(
        store, daily_summary(*read_sales_inputs(spark, data_dir)), encodings, strict
    )
    exports = [
        _read_records_as_hex(spark, f"{store.location}/{name}").withColumn(
            "encoding", F.lit(name)
        )
        for name in encodings
    ]
    return union_by_name(exports).select("encoding", "line_no", "line_hex")
