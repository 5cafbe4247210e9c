"""Deduplicate raw order records to one row per order.

A record is a *candidate* if it has the required payment status and at least one valid item. The earliest
candidate per order id is kept, ordered by timestamp (unparseable last), then by file and position. Items are
reduced within each record, so the single shuffle moves one narrow row per record rather than one per item.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_time
from tillroll.functions.items import get_price_predicate, total_quantity, total_value
from tillroll.functions.money import line_gross, null_to_zero
from tillroll.operators.dedup import keep_first_row
from tillroll.operators.lines import filter_status
from tillroll.schemas import RECORD_KEY
from tillroll.settings import DEFAULT_RULES, WHOLE_ORDER_RULES, Rules


def is_paid() -> Column:
    """Return a null-safe predicate that is true when the payment status is exactly ``paid``."""
    return F.col("payment_status").eqNullSafe(DEFAULT_RULES.payment_status)


def with_order_time(records: DataFrame) -> DataFrame:
    """Add ``order_time``, which is null where ``created_at`` cannot be parsed."""
    return records.withColumn("order_time", parse_time(F.col("created_at")))


def dedup_sort_keys() -> list[Column]:
    """Return ascending sort keys that rank an order's earliest record first, with no ties."""
    return [
        F.isnull("order_time").alias("is_undated"),
        F.col("order_time"),
        *map(F.col, RECORD_KEY),
    ]


def earliest_copy_value(value: Column, among: Column | None = None) -> Column:
    """Return an aggregate that takes ``value`` from the group's earliest record, optionally filtered by ``among``."""
    sort_key = F.struct(*dedup_sort_keys())
    return F.min_by(value, sort_key if among is None else F.when(among, sort_key))


def candidate_copies(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the candidate records with ``order_time`` and the items that count under ``rules``.

    In whole-order mode, each row has the array of valid ``items``. Otherwise each row has one line's
    ``qty`` and ``unit_price``. In the rare case that a record's first item is invalid, it produces one row
    per valid item, with ``item_pos`` giving the original order.
    """
    is_valid_item = get_price_predicate(
        allow_negative=not rules.exclude_negative_prices
    )
    df = with_order_time(filter_status(records, rules.payment_status))
    items = F.col("items")
    is_first_item_valid = is_valid_item(F.get(items, 0))
    if rules.counts_whole_orders:
        has_valid_item = is_first_item_valid | F.exists(items, is_valid_item)
        return df.filter(has_valid_item).withColumns(
            {"items": F.filter(items, is_valid_item), "item_pos": F.lit(0)}
        )
    # Unlike searching the array with a higher-order function, this stays within whole-stage codegen.
    candidate_items = F.when(is_first_item_valid, F.slice(items, 1, 1)).otherwise(items)
    lines = df.select(
        "*", F.posexplode(candidate_items).alias("item_pos", "item")
    ).filter(is_valid_item(F.col("item")))
    return lines.select("*", "item.qty", "item.unit_price").drop("items", "item")


def keep_first_order(candidates: DataFrame) -> DataFrame:
    """Keep the earliest candidate per order id. Null ids form a single group."""
    return keep_first_row(
        candidates,
        ["order_id"],
        [F.asc_nulls_last("order_time"), *RECORD_KEY, "item_pos"],
    )


def with_order_totals(candidates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add each candidate's ``line_count``, ``items_sold`` and exact ``gross``. A null quantity counts as zero."""
    if rules.counts_whole_orders:
        items = F.col("items")
        line_count = F.array_size(items)
        quantity = total_quantity(items)
        gross = total_value(items)
    else:
        line_count = F.lit(1)
        quantity = null_to_zero("qty")
        gross = line_gross(null_to_zero("qty"), F.col("unit_price"))
    return candidates.withColumns(
        {
            "line_count": line_count.cast("bigint"),
            "items_sold": quantity,
            "gross": gross,
        }
    )


def candidates_with_totals(
    records: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the candidates that have a non-null order id, with their totals."""
    return with_order_totals(
        candidate_copies(records.filter("order_id IS NOT NULL"), rules), rules
    )


def with_order_date(orders: DataFrame) -> DataFrame:
    """Add ``order_date``, derived from ``order_time``."""
    return orders.withColumn("order_date", F.col("order_time").cast("date"))


def deduplicate_orders(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the earliest candidate per non-null order id, with its totals and ``order_date``."""
    candidates = candidate_copies(records.filter("order_id IS NOT NULL"), rules)
    # Keep shuffled rows narrow: compute totals before the shuffle for item arrays, and after it for single lines.
    if rules.counts_whole_orders:
        return with_order_date(keep_first_order(with_order_totals(candidates, rules)))
    return with_order_date(with_order_totals(keep_first_order(candidates), rules))


def whole_orders(records: DataFrame) -> DataFrame:
    """Return deduplicated orders with totals over all their valid items."""
    return deduplicate_orders(records, WHOLE_ORDER_RULES)


def customer_orders(records: DataFrame) -> DataFrame:
    """Return the ``whole_orders`` rows that have a customer id and a valid timestamp."""
    return whole_orders(records).filter(
        "customer_id IS NOT NULL AND order_time IS NOT NULL"
    )


def sold_items(orders: DataFrame, *columns: str) -> DataFrame:
    """Explode to one row per item with a non-null SKU: the given columns, ``qty``, ``sku`` and ``unit_price``."""
    return orders.select(*columns, F.inline("items")).filter("sku IS NOT NULL")
