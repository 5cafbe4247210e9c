"""Line-level views of order records, before deduplication or customer validation."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import line_gross, cast_decimals_to_double
from tillroll.operators.lines import (
    filter_status,
    item_lines,
    negative_price_lines,
    valid_price_lines,
)
from tillroll.schemas import ITEM_COLUMNS, ORDER_FIELDS, RECORD_KEY, REJECT
from tillroll.settings import DEFAULT_RULES, Rules
from tillroll.sinks.addresses import export_current_outputs
from tillroll.sinks.csv_exports import REJECTS_OUTPUT, write_rejects
from tillroll.sinks.store import Store
from tillroll.sources.exports import read_rejects
from tillroll.sources.tables import read_table

log = logging.getLogger(__name__)


def rejected_lines(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the negative-price lines of paid records unchanged, or no rows if the rules allow negative prices."""
    flagged = filter_status(records, rules.payment_status).filter(
        F.array_min("items.unit_price") < 0
    )
    return (
        negative_price_lines(item_lines(flagged))
        .filter(F.lit(rules.exclude_negative_prices))
        .select(*REJECT.names)
    )


def publish_rejects(
    store: Store,
    records: DataFrame,
    rules: Rules = DEFAULT_RULES,
    encoding: str = "utf-8",
) -> int:
    """Replace the rejects CSV folder, then log and return the number of rejected lines."""
    count = write_rejects(store, rejected_lines(records, rules), encoding=encoding)
    log.info("rejected %d lines with a negative price", count)
    return count


def line_revenue(
    records: DataFrame, status: str = DEFAULT_RULES.payment_status
) -> DataFrame:
    """Return each valid paid line's unrounded ``line_gross``, sorted by order id (string or integer) and quantity."""
    lines = valid_price_lines(item_lines(filter_status(records, status)))
    # Extra sort keys let range partitioning split the lines of a heavily duplicated order, avoiding skew.
    tie_breakers = [name for name in RECORD_KEY if name in records.columns]
    return lines.orderBy(
        F.asc_nulls_last("order_id"), F.asc_nulls_last("item_qty"), *tie_breakers
    ).select(
        "order_id",
        "item_qty",
        "item_unit_price",
        line_gross(F.col("item_qty"), F.col("item_unit_price")).alias("line_gross"),
    )


def rejects_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the paid lines rejected for a negative price so that they can be reviewed."""
    store = Store.for_job(spark, output_dir, "rejects_items")
    publish_rejects(store, read_table(spark, data_dir, "order_records"))
    if output_dir:
        export_current_outputs(store, [REJECTS_OUTPUT])
    return read_rejects(spark, store.paths(REJECTS_OUTPUT))


def paid_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gross revenue of each valid paid line as received, including duplicates, sorted by order."""
    return cast_decimals_to_double(
        line_revenue(read_table(spark, data_dir, "order_records", as_stored=True))
    )


def order_lines_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw records for tools that cannot read arrays; a record without items keeps one row."""
    lines = item_lines(read_table(spark, data_dir, "order_records"), keep_empty=True)
    return lines.select(*RECORD_KEY, *ORDER_FIELDS, "item_pos", *ITEM_COLUMNS)
