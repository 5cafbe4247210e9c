"""Restate a published summary when late orders, late refunds or a new customer export affect past dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.dates import parse_date
from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators.balance import shuffle_partitions
from tillroll.plans.incremental.ledger import SalesLedger, sales_events
from tillroll.plans.incremental.loaded_files import claim_new_files
from tillroll.plans.sales.summary import SUMMARY_TABLE
from tillroll.schemas import ORDER_RECORD, REFUND, SUMMARY_KEYS
from tillroll.session import run_concurrently
from tillroll.settings import SUMMARY_CSV, CsvFormat
from tillroll.sinks.csv_exports import write_daily_csv
from tillroll.sinks.partitions import partition_by_day, get_partition_values
from tillroll.sinks.store import Store
from tillroll.sources.tables import read_sales_inputs, read_table
from tillroll.workspace import materialize

BOOKED_REFUNDS = "booked_refunds"
CHANGES_TABLE = "summary_changes"

_CHANGE_TYPE_EXPR = "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS change"


class RestatableSummary:
    """A daily summary, partitioned by date and backed by a ledger so it can be restated without the raw orders.

    Deliveries of orders, refunds and customers may be applied in any order. Each rewrites only the affected date
    partitions and returns the changed rows, with their keys and their measures as ``old`` and ``new`` structs.
    A delivery with no new data returns the corresponding previous change report.

    Args:
        csv: The format of the daily CSV files, which are kept in sync with the table. ``None`` disables CSV output.
    """

    def __init__(self, store: Store, csv: CsvFormat | None = SUMMARY_CSV):
        self._store = store
        self._ledger = SalesLedger(store)
        self._csv = csv

    @property
    def is_published(self) -> bool:
        """Whether the initial summary has been published."""
        return self._ledger.exists

    def publish(
        self, records: DataFrame, customers: DataFrame, refunds: DataFrame
    ) -> None:
        """Build and publish the initial summary."""
        store = self._store
        if self.is_published:
            raise ValueError(f"{store.location} already holds a summary")
        with store.release():
            run_concurrently(
                store.spark,
                lambda: self._write_dates(
                    self._ledger.open(sales_events(records, refunds), customers),
                    only=None,
                ),
                lambda: claim_new_files(store, SUMMARY_TABLE, records),
                lambda: store.append(BOOKED_REFUNDS, refunds.select(*REFUND.names)),
            )

    def apply_orders(self, records: DataFrame) -> DataFrame:
        """Apply the records from files that have not been loaded yet. Deliveries may overlap."""
        with self._store.release():
            new_records = claim_new_files(self._store, SUMMARY_TABLE, records)
            label = self._numbered("orders", is_new=not new_records.isEmpty())
            if label not in self._store.marks:
                self._restate(
                    label,
                    self._ledger.book(sales_events(new_records, self._no_rows(REFUND))),
                )
        return self._store.read(CHANGES_TABLE, [label])

    def apply_refunds(self, delivery: str, refunds: DataFrame) -> DataFrame:
        """Apply new refunds to their orders' dates. Idempotent for a given ``delivery`` name."""
        label = f"refunds {delivery}"
        if label not in self._store.marks:
            events = sales_events(self._no_rows(ORDER_RECORD), refunds)
            with self._store.release():
                run_concurrently(
                    self._store.spark,
                    lambda: self._restate(label, self._ledger.book(events)),
                    lambda: self._store.append(
                        BOOKED_REFUNDS, refunds.select(*REFUND.names)
                    ),
                )
        return self._store.read(CHANGES_TABLE, [label])

    def catch_up_refunds(self, refunds: DataFrame) -> DataFrame:
        """Apply the unprocessed rows of the full refund history. Duplicate rows are matched by occurrence count."""
        new_refunds = materialize(
            refunds.select(*REFUND.names).exceptAll(self._store.read(BOOKED_REFUNDS))
        )
        with self._store.release():
            return self.apply_refunds(
                self._numbered("caught up", is_new=not new_refunds.isEmpty()),
                new_refunds,
            )

    def apply_customers(self, delivery: str, customers: DataFrame) -> DataFrame:
        """Replace the customer data for all dates, including historical ones."""
        label = f"customers {delivery}"
        if label not in self._store.marks:
            with self._store.release():
                self._restate(label, self._ledger.replace_customers(customers))
        return self._store.read(CHANGES_TABLE, [label])

    def _numbered(self, kind: str, is_new: bool) -> str:
        self._store.marks[kind] = self._store.marks.get(kind, 0) + is_new
        return f"{kind} {self._store.marks[kind]}"

    def _no_rows(self, schema: StructType) -> DataFrame:
        return self._store.spark.createDataFrame([], schema).limit(0)

    def _restate(self, label: str, changes: DataFrame) -> None:
        self._store.append(CHANGES_TABLE, changes, label)
        self._store.marks[label] = True
        changes = self._store.read(CHANGES_TABLE, [label])
        if affected_dates := get_partition_values(changes, partition_by_day("date")):
            self._write_dates(changes, only=affected_dates)

    def _write_dates(self, changes: DataFrame, only: set[str] | None) -> None:
        """Apply inserts, updates and deletes to the table and CSV files for the dates in ``only``.

        If ``only`` is ``None``, both are fully overwritten.
        """
        store, keys = self._store, list(SUMMARY_KEYS)
        summary = changes.filter("new IS NOT NULL").select(*keys, "new.*")
        if only:
            summary = summary.unionByName(
                store.read(SUMMARY_TABLE, only).join(changes, keys, "left_anti")
            )
        summary = materialize(summary)
        by_date = summary.repartition(shuffle_partitions(store.spark), "date")
        writes = [
            lambda: store.replace_partitions(
                SUMMARY_TABLE, by_date, partition_by_day("date"), only
            )
        ]
        if self._csv:
            writes.append(lambda: write_daily_csv(store, summary, self._csv, only=only))
        run_concurrently(store.spark, *writes)


def summary_restatement_by_late_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_late_file: str = "orders_2025-06",
) -> DataFrame:
    """Publish the summary from files before ``first_late_file``, apply unprocessed files, and report the changes."""
    records, customers, refunds = read_sales_inputs(spark, data_dir)
    summary = RestatableSummary(
        Store.for_job(spark, output_dir, "summary_restatement_by_late_orders")
    )
    if not summary.is_published:
        summary.publish(
            records.filter(F.col("source_file") < first_late_file), customers, refunds
        )
    report = summary.apply_orders(records).selectExpr(
        *SUMMARY_KEYS,
        _CHANGE_TYPE_EXPR,
        "old.orders_count AS old_orders",
        "new.orders_count AS new_orders",
        "old.unique_customers AS old_customers",
        "new.unique_customers AS new_customers",
        "old.net_revenue_eur AS old_net_eur",
        "new.net_revenue_eur AS new_net_eur",
    )
    return cast_decimals_to_double(report)


def late_refund_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    published_on: date = date(2025, 6, 1),
) -> DataFrame:
    """Publish the summary with the refunds dated before ``published_on``, apply the rest, and report the changes."""
    records, customers, refunds = read_sales_inputs(spark, data_dir)
    is_before_cutoff = F.coalesce(
        parse_date(F.col("created_at")) < published_on, F.lit(False)
    )
    summary = RestatableSummary(
        Store.for_job(spark, output_dir, "late_refund_restatement")
    )
    if not summary.is_published:
        summary.publish(records, customers, refunds.filter(is_before_cutoff))
    changes = summary.catch_up_refunds(refunds)
    report = changes.selectExpr(
        *SUMMARY_KEYS,
        "old.refunds_eur AS old_refunds_eur",
        "new.refunds_eur AS new_refunds_eur",
        "old.net_revenue_eur AS old_net_eur",
        "new.net_revenue_eur AS new_net_eur",
    )
    return cast_decimals_to_double(report)


def customer_refresh_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: str = "refresh",
) -> DataFrame:
    """Publish the summary, restate it with the new customer export, and report the changes.

    Give each new export a unique ``delivery`` name. Reusing a name returns its report without applying the export.
    """
    summary = RestatableSummary(
        Store.for_job(spark, output_dir, "customer_refresh_restatement"), csv=None
    )
    if not summary.is_published:
        summary.publish(*read_sales_inputs(spark, data_dir))
    changes = summary.apply_customers(
        delivery, read_table(spark, data_dir, "customer_refresh")
    )
    report = changes.selectExpr(
        *SUMMARY_KEYS,
        _CHANGE_TYPE_EXPR,
        "old.orders_count AS old_orders",
        "new.orders_count AS new_orders",
        "old.net_revenue_eur AS old_net_eur",
        "new.net_revenue_eur AS new_net_eur",
    )
    return cast_decimals_to_double(report)
