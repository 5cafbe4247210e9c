"""Exact medians for groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BANDS_PER_DECADE = 500


def lower_medians(
    histogram: DataFrame, key: str, value_col: str, weight_col: str
) -> DataFrame:
    """Return each key's total count ``n`` and lower ``median``, the value at position ceil(n / 2) in ascending order.

    ``histogram`` has one row per key and positive value, with its frequency in ``weight_col``.
    It is read twice. Counts over narrow logarithmic buckets locate the bucket containing the median,
    and only that bucket is sorted, so no single task has to process all the values of a key.
    """
    bucketed = histogram.select(
        key,
        value_col,
        weight_col,
        F.floor(F.log10(value_col) * _BANDS_PER_DECADE).alias("band"),
    )
    key_window = Window.partitionBy(key)
    median_buckets = (
        bucketed.groupBy(key, "band")
        .agg(F.sum(weight_col).alias("in_band"))
        .withColumns(
            {
                "n": F.sum("in_band").over(key_window),
                "through": F.sum("in_band").over(key_window.orderBy("band")),
            }
        )
        .withColumn("position", F.expr("(n + 1) div 2 - (through - in_band)"))
        .filter("position BETWEEN 1 AND in_band")
    )
    cumulative_weight = F.sum(weight_col).over(
        Window.partitionBy(key, "band").orderBy(value_col)
    )
    return (
        bucketed.join(
            median_buckets.select(key, "band", "n", "position"), [key, "band"]
        )
        .withColumn("reached", cumulative_weight)
        .filter(
            F.col("position").between(
                F.col("reached") - F.col(weight_col) + 1, F.col("reached")
            )
        )
        .select(key, F.col(value_col).alias("median"), "n")
    )
