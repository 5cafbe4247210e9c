"""Flatten nested order records into line items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import is_negative_price, is_valid_price


def filter_status(records: DataFrame, status: str = "paid") -> DataFrame:
    """Return the records whose ``payment_status`` equals ``status``. The match is case- and whitespace-sensitive."""
    return records.filter(F.col("payment_status") == status)


def explode_items(
    records: DataFrame, column: str = "items", keep_empty: bool = False
) -> DataFrame:
    """Explode an array column into one row per element, as ``item`` and a zero-based ``item_pos``.

    With ``keep_empty``, an empty or null array produces one row in which both columns are null.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return records.select("*", explode(column).alias("item_pos", "item")).drop(column)


def flatten_struct(
    df: DataFrame, column: str = "item", prefix: str = "item_"
) -> DataFrame:
    """Replace a struct column with one prefixed column per field."""
    fields = [
        F.col(column)[name].alias(prefix + name)
        for name in df.schema[column].dataType.names
    ]
    return df.select("*", *fields).drop(column)


def item_lines(records: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per item, with the record's columns, ``item_pos`` and the item's fields as ``item_*``."""
    return flatten_struct(explode_items(records, keep_empty=keep_empty))


def negative_price_lines(lines: DataFrame) -> DataFrame:
    """Return the line items to reject for having a negative unit price."""
    return lines.filter(is_negative_price(F.col("item_unit_price")))


def valid_price_lines(lines: DataFrame) -> DataFrame:
    """Return the line items with a non-negative price. Those with a missing price are neither valid nor rejected."""
    return lines.filter(is_valid_price(F.col("item_unit_price")))
