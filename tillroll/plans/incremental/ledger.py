"""Incrementally maintained exact aggregates for the daily summary.

State is kept in three keyed tables. ``order_balances`` holds each order's earliest record and cumulative refunds.
``customer_days`` aggregates those per customer, date and channel, which keeps distinct customer counts exact.
``summary_totals`` rolls these up per date, city and channel, unrounded. At each level, changed rows retract their
previous contribution and add their new one. Each level is written while the next one is computed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import TOTAL_TYPE, null_to_zero, revenue_columns
from tillroll.plans.steps.customers import customer_cities
from tillroll.plans.steps.orders import (
    dedup_sort_keys,
    candidates_with_totals,
    with_order_date,
)
from tillroll.plans.steps.refunds import clean_refunds
from tillroll.plans.steps.sales import (
    AMOUNTS,
    CUSTOMER_DAY,
    has_summary_keys,
    join_customer_cities,
    sum_columns,
)
from tillroll.schemas import SUMMARY_COUNTS, SUMMARY_KEYS
from tillroll.session import run_concurrently
from tillroll.sinks.keyed import KeyedTable
from tillroll.sinks.store import Store
from tillroll.workspace import materialize

CUSTOMER_CITIES = "customer_cities"

_DAY_MEASURES = ("orders_count", *AMOUNTS)
_GROUP_MEASURES = ("unique_customers", *_DAY_MEASURES)


def sales_events(records: DataFrame, refunds: DataFrame) -> DataFrame:
    """Union batch or streaming order records and refunds into events: ``order_id`` with ``copy`` or ``refunds``."""
    # The sort keys come first in the struct, so the minimum is the earliest record.
    record = F.struct(
        *dedup_sort_keys(), "item_pos", "customer_id", "channel", "items_sold", "gross"
    ).alias("copy")
    keyed_refunds = clean_refunds(refunds).dropna(subset="order_id")
    refund_events = keyed_refunds.select(
        "order_id",
        F.col("amount").cast(TOTAL_TYPE).alias("refunds"),
        F.col("refund_time").cast("date").alias("refund_date"),
    )
    return (
        candidates_with_totals(records)
        .select("order_id", record)
        .unionByName(refund_events, allowMissingColumns=True)
    )


def aggregate_order_balances(events: DataFrame, *keys: str) -> DataFrame:
    """Return the earliest record (``copy``) and total ``refunds``, grouped by order and any additional ``keys``."""
    return events.groupBy("order_id", *keys).agg(
        F.min("copy").alias("copy"), null_to_zero(F.sum("refunds")).alias("refunds")
    )


def sales_contributions(orders: DataFrame, *columns: str) -> DataFrame:
    """Return each ``aggregate_order_balances`` row's contribution, if any, to its customer, date and channel totals."""
    sales = with_order_date(orders.select("copy.*", "refunds", *columns)).filter(
        has_summary_keys()
    )
    dated_sales = sales.withColumnRenamed("order_date", "date")
    return dated_sales.select(
        *CUSTOMER_DAY, F.lit(1).alias("orders_count"), *AMOUNTS, *columns
    )


class SalesLedger:
    """Maintains the three state tables in a store. Update methods must be called within a release.

    They return the changed summary rows, with their keys and their measures as ``old`` and ``new`` structs.
    """

    def __init__(self, store: Store):
        self._store = store
        self._orders = KeyedTable(store, "order_balances", ["order_id"])
        self._days = KeyedTable(
            store, "customer_days", ["date", "customer_id", "channel"]
        )
        self._totals = KeyedTable(store, "summary_totals", SUMMARY_KEYS)

    @property
    def exists(self) -> bool:
        """Whether the ledger has been initialized."""
        return self._totals.exists

    def open(self, events: DataFrame, customers: DataFrame) -> DataFrame:
        """Initialize the ledger from a customer table and the first batch of ``sales_events``."""
        self._store.replace(CUSTOMER_CITIES, customer_cities(customers))
        return self.book(events)

    def book(self, events: DataFrame) -> DataFrame:
        """Apply a batch of ``sales_events``.

        Refunds are held in state until their order arrives, and an earlier record of an order replaces a later one.
        """
        incoming = materialize(aggregate_order_balances(events))
        before = self._orders.find(incoming)
        after = (
            materialize(aggregate_order_balances(before.unionByName(incoming)))
            if self._orders.exists
            else incoming
        )
        deltas = _compute_deltas(
            sales_contributions(before), sales_contributions(after), _DAY_MEASURES
        )
        return run_concurrently(
            self._store.spark,
            lambda: self._add_to_days(deltas),
            lambda: self._orders.upsert(after),
        )[0]

    def has_customers(self, customers: DataFrame) -> bool:
        """Return whether ``customers`` produces the same customer-to-city mapping as the stored one."""
        stored = self._store.read(CUSTOMER_CITIES)
        incoming = customer_cities(customers)
        return (
            stored.unionByName(incoming)
            .groupBy(*stored.columns)
            .count()
            .filter("count = 1")
            .isEmpty()
        )

    def replace_customers(self, customers: DataFrame) -> DataFrame:
        """Replace the customer-to-city mapping and restate the totals for all dates, including historical ones."""
        self._store.replace(CUSTOMER_CITIES, customer_cities(customers))
        with_city = self._in_cities(_with_customer_count(self._days.read()))
        return self._add_to_totals(
            _compute_deltas(
                self._totals.read(), with_city.drop("customer_id"), _GROUP_MEASURES
            )
        )

    def _in_cities(self, customer_days: DataFrame) -> DataFrame:
        return join_customer_cities(
            customer_days, self._store.read(CUSTOMER_CITIES)
        ).drop("listed")

    def _add_to_days(self, deltas: DataFrame) -> DataFrame:
        def propagate_to_totals(before: DataFrame, after: DataFrame) -> DataFrame:
            summary_deltas = _compute_deltas(
                _with_customer_count(before),
                _with_customer_count(after),
                _GROUP_MEASURES,
            )
            return self._add_to_totals(self._in_cities(summary_deltas))

        return _apply_deltas(self._days, deltas, _DAY_MEASURES, propagate_to_totals)

    def _add_to_totals(self, deltas: DataFrame) -> DataFrame:
        return _apply_deltas(self._totals, deltas, _GROUP_MEASURES, _changed_totals)


def _changed_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    keys = list(SUMMARY_KEYS)
    measures = F.struct(*SUMMARY_COUNTS, *revenue_columns("gross", "refunds"))
    old = before.select(*keys, measures.alias("old"))
    new = after.select(*keys, measures.alias("new"))
    return old.join(new, keys, "full").filter("old IS DISTINCT FROM new")


def _with_customer_count(customer_days: DataFrame) -> DataFrame:
    return customer_days.withColumn("unique_customers", F.lit(1))


def _compute_deltas(
    before: DataFrame, after: DataFrame, measures: Sequence[str]
) -> DataFrame:
    return after.unionByName(
        before.withColumns({name: -F.col(name) for name in measures})
    )


def _apply_deltas(
    table: KeyedTable,
    deltas: DataFrame,
    measures: Sequence[str],
    propagate: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply signed deltas to an aggregate table and call ``propagate`` with the changed rows, before and after."""
    is_nonzero = F.greatest(*(F.col(name) != 0 for name in measures))
    net = materialize(
        deltas.groupBy(*table.keys).agg(*sum_columns(*measures)).filter(is_nonzero)
    )
    before = table.find(net)
    after = (
        materialize(
            before.unionByName(net).groupBy(*table.keys).agg(*sum_columns(*measures))
        )
        if table.exists
        else net
    )
    upserts = after.filter("orders_count > 0")
    deletes = after.filter("orders_count = 0")
    return run_concurrently(
        net.sparkSession,
        lambda: propagate(before, upserts),
        lambda: table.upsert(upserts, deletes),
    )[0]
