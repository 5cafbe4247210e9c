"""Normalize flag values to booleans."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType

from tillroll.functions.text import is_one_of

# Strings treated as true after trimming and lowercasing.
TRUE_VALUES = ("1", "true", "yes", "y", "t")


def to_flag(value: Column, data_type: DataType | None = None) -> Column:
    """Convert a value to a non-null boolean.

    ``data_type`` is the column's type and defaults to string. Booleans pass through, numbers are true
    unless zero or NaN, and strings are true if in ``TRUE_VALUES``, ignoring case and surrounding whitespace.
    """
    if isinstance(data_type, BooleanType):
        flag = value
    elif isinstance(data_type, NumericType):
        flag = (value != 0) & ~F.isnan(value)
    else:
        flag = is_one_of(value, *TRUE_VALUES)
    return F.coalesce(flag, F.lit(False))
