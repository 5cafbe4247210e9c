"""Building blocks for column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Referenced in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(array: Column) -> Column:
    """Return an array's zero-based indices. Unlike ``sequence``, the result is empty for an empty array."""
    return F.transform(array, lambda _, index: index)
