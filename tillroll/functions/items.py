"""Filter and aggregate an order's items array without exploding it."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.money import (
    TOTAL_TYPE,
    is_negative_price,
    is_priced,
    is_valid_price,
    line_gross,
    null_to_zero,
)


def get_price_predicate(allow_negative: bool = False) -> Callable[[Column], Column]:
    """Return the predicate for a *valid* item: one with a non-negative price, or any price with ``allow_negative``."""
    price_check = is_priced if allow_negative else is_valid_price
    return lambda item: price_check(item["unit_price"])


def filter_valid_items(items: Column, allow_negative: bool = False) -> Column:
    """Return the valid items in their original order."""
    return F.filter(items, get_price_predicate(allow_negative))


def filter_rejected_items(items: Column) -> Column:
    """Return the items with a negative price."""
    return F.filter(items, lambda item: is_negative_price(item["unit_price"]))


def count_items(items: Column) -> Column:
    """Return the array size, including null elements, or zero for a null array."""
    return null_to_zero(F.array_size(items))


def total_quantity(items: Column) -> Column:
    """Sum the item quantities, treating null as zero."""
    return null_to_zero(
        F.aggregate(
            items,
            F.lit(0).cast("bigint"),
            lambda acc, item: acc + null_to_zero(item["qty"]),
        )
    )


def item_value(item: Column) -> Column:
    """Return the exact product of quantity and unit price, or zero if either is missing."""
    return null_to_zero(line_gross(item["qty"], item["unit_price"]))


def total_value(items: Column) -> Column:
    """Return the exact sum of the item values."""
    return null_to_zero(
        F.aggregate(
            items, F.lit(0).cast(TOTAL_TYPE), lambda acc, item: acc + item_value(item)
        )
    )
