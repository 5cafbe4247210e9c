"""Shared string patterns and column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four ASCII separators, matching what ``str.strip`` removes.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return text.rlike(rf"\A{WHITE_SPACE}*+\z")


def is_one_of(text: Column, *words: str) -> Column:
    """Check whether the text matches one of the given plain ASCII words, ignoring case and surrounding whitespace."""
    return text.rlike(rf"\A{WHITE_SPACE}*+(?i:{'|'.join(words)}){WHITE_SPACE}*+\z")


def is_decimal_number(text: Column) -> Column:
    """Check whether the text is a number with an optional sign, decimal point, exponent and surrounding spaces."""
    return text.rlike(r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z")


def is_integer(text: Column) -> Column:
    """Check whether the text is a 64-bit integer, ignoring surrounding spaces."""
    return text.rlike(r"\A *+[+-]?\d++ *+\z") & text.try_cast("bigint").isNotNull()


def file_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def folder_name(path: Column) -> Column:
    """Return the part of the path before the last slash, or an empty string if there is no slash."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)
