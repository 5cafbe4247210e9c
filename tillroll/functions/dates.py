"""Timezone-naive timestamp parsing and date arithmetic for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import WHITE_SPACE

SECONDS_PER_DAY = 86_400

_YEAR_PATTERN = r"(?!0000)\d{4}"
_STRICT_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d?-\d\d?(?: \d\d?:\d\d?:\d\d?)?\z"
_LENIENT_DATE_PATTERN = rf"\A{WHITE_SPACE}*+({_YEAR_PATTERN}(?:-\d\d?-\d\d?(?=[ T])|(?:-\d\d?){{0,2}}(?={WHITE_SPACE}*+\z)))"


def parse_time(text: Column) -> Column:
    """Parse a string that is exactly ``yyyy-M-d H:m:s`` or ``yyyy-M-d`` (midnight) as a timestamp; null if invalid.

    These formats define a *parseable* timestamp throughout this package.
    """
    return F.when(text.rlike(_STRICT_DATE_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """Return the date of a parseable timestamp string, otherwise null."""
    return parse_time(text).cast("date")


def lenient_date(text: Column) -> Column:
    """Parse an ISO-like string as a date, returning null if it is invalid.

    Accepts surrounding whitespace, ``yyyy`` and ``yyyy-M`` (missing parts default to 1), and
    ``yyyy-M-d`` followed by a space or ``T`` and any suffix.
    """
    return F.regexp_extract(text, _LENIENT_DATE_PATTERN, 1).try_cast("date")


def parse_order_file_date(file_name: Column) -> Column:
    """Return the date from a file name that is exactly ``orders_YYYY-MM-DD.json``, otherwise null."""
    return parse_date(
        F.regexp_extract(file_name, r"\Aorders_(\d{4}-\d\d-\d\d)\.json\z", 1)
    )


def day_key(day: Column) -> Column:
    """Format a date as ``YYYYMMDD``."""
    return F.replace(day.cast("string"), F.lit("-"), F.lit(""))


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    """Return the first day of a date's month."""
    return F.trunc(day, "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, regardless of the session's daylight saving rules."""
    return (end - start).cast("bigint")
