"""Apply a user-defined Python function to a column."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def apply_scalar_udf(
    df: DataFrame,
    column: str,
    func: Callable[[Any], Any],
    return_type: DataType | str,
    into: str | None = None,
) -> DataFrame:
    """Apply ``func`` to ``column``, replacing it or writing to the column ``into``. Nulls are passed as ``None``.

    Values are serialized to Python in Arrow batches. Prefer built-in expressions where possible, as they are faster.
    """
    return df.withColumn(
        into or column, F.udf(func, return_type, useArrow=True)(column)
    )
