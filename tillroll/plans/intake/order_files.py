"""Load the order files with their declared schema and quarantine invalid files and records."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.lines import item_lines
from tillroll.schemas import ITEM_COLUMNS, ORDER_FIELDS, RECORD_KEY
from tillroll.sinks.store import Store
from tillroll.sources.landing import Landing, open_landing
from tillroll.sources.order_json import (
    QUARANTINE_TABLE,
    faults,
    good_records,
    scan_json,
)

RECORDS_TABLE = "order_records"


def load_order_files(store: Store, landing: Landing) -> DataFrame:
    """Overwrite the records table with the valid records, keeping their nesting, source file and position."""
    return store.replace(RECORDS_TABLE, good_records(scan_json(landing)))


def quarantine_order_files(store: Store, landing: Landing) -> DataFrame:
    """Overwrite the quarantine table with each invalid file or element, its text and the rejection reason."""
    return store.replace(QUARANTINE_TABLE, faults(scan_json(landing)))


def read_order_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the valid records from all order files and return them with one row per item."""
    store = Store.for_job(spark, output_dir, "read_order_files")
    lines = item_lines(
        load_order_files(store, open_landing(spark, data_dir)), keep_empty=True
    )
    return lines.select(*RECORD_KEY, *ORDER_FIELDS, "item_pos", *ITEM_COLUMNS)


def order_file_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every order file or record that fails to load, with the reason, so it can be fixed upstream."""
    store = Store.for_job(spark, output_dir, "order_file_quarantine")
    return quarantine_order_files(store, open_landing(spark, data_dir)).drop("text")
