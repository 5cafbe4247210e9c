"""Streaming ingestion of order files from the landing folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.items import count_items, filter_rejected_items
from tillroll.operators.balance import repartition_for_parallelism
from tillroll.plans.intake.order_files import RECORDS_TABLE
from tillroll.plans.sales.lines import rejected_lines
from tillroll.plans.steps.orders import is_paid
from tillroll.session import run_concurrently
from tillroll.settings import ORDERS_PATTERN
from tillroll.sinks.csv_exports import write_rejects
from tillroll.sinks.store import Store
from tillroll.sources.landing import (
    ARCHIVE_TABLE,
    LandingFolder,
    has_archive,
    name_matches,
)
from tillroll.sources.order_json import (
    QUARANTINE_TABLE,
    validate_order_files,
    faults,
    good_records,
)
from tillroll.sources.tables import stream_table
from tillroll.streaming.runner import start_foreach_batch_query
from tillroll.workspace import materialize

INGEST_LOG_TABLE = "ingest_log"

_MAX_FILES_PER_BATCH = 20_000


def start_file_ingest(
    location: str, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that atomically appends each new order file's records, rejects, errors and log entry.

    ``location`` is a folder containing either raw files or a ``landing_files`` table. Each file is read only once,
    so move it in after it is fully written.
    """
    spark = store.spark
    if has_archive(spark, location):
        files = stream_table(spark, location, ARCHIVE_TABLE).filter(
            name_matches(F.col("path"), ORDERS_PATTERN)
        )
        return start_foreach_batch_query(
            files, store, "file_ingest", _ingest_files, interval
        )
    # Spark's file source skips empty files and some folders, so use a rate source just to trigger polling.
    trigger_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start_foreach_batch_query(
        trigger_stream,
        store,
        "folder_ingest",
        partial(_ingest_new_files, location),
        interval,
    )


def _ingest_new_files(location: str, store: Store, _: DataFrame) -> None:
    """Ingest all files in the folder that are not yet in the ingest log, in bounded batches."""
    folder = LandingFolder(store.spark, location)
    while True:
        pending_files = folder.paths(ORDERS_PATTERN)
        if INGEST_LOG_TABLE in store:
            pending_files = pending_files.join(
                store.read(INGEST_LOG_TABLE), "path", "left_anti"
            )
        paths = [path for (path,) in pending_files.take(_MAX_FILES_PER_BATCH)]
        if paths or INGEST_LOG_TABLE not in store:
            _ingest_files(store, folder.texts_where(F.col("path").isin(paths)))
        if len(paths) < _MAX_FILES_PER_BATCH:
            return


def _ingest_files(store: Store, files: DataFrame) -> None:
    validated = materialize(
        validate_order_files(repartition_for_parallelism(files, "path"))
    )
    records = good_records(validated)
    run_concurrently(
        store.spark,
        lambda: store.append(RECORDS_TABLE, records),
        lambda: write_rejects(store, rejected_lines(records), append=True),
        lambda: store.append(QUARANTINE_TABLE, faults(validated)),
        lambda: store.append(INGEST_LOG_TABLE, _build_log_entries(validated)),
    )


def _build_log_entries(validated: DataFrame) -> DataFrame:
    is_record = F.col("record_pos").isNotNull()
    reason = F.col("reason")
    return (
        validated.select(
            F.col("source_file").alias("path"),
            "record_pos",
            reason,
            "order.payment_status",
            "order.items",
        )
        .groupBy(
            "path",
            F.coalesce(F.when(~is_record, reason), F.lit("loaded")).alias("status"),
        )
        .agg(
            F.count_if(is_record & reason.isNull()).alias("good_records"),
            F.count_if(is_record & reason.isNotNull()).alias("bad_records"),
            F.sum(
                count_items(F.when(is_paid(), filter_rejected_items(F.col("items"))))
            ).alias("rejected_lines"),
        )
    )


def stream_order_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the delivered order files as a stream, exactly once, and return the log with one entry per file."""
    store = Store.for_job(spark, output_dir, "stream_order_file_ingest")
    start_file_ingest(data_dir, store).awaitTermination()
    return store.read(INGEST_LOG_TABLE)
