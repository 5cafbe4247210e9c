"""Mergeable quantile sketches represented as DataFrames (Masson, Rim and Lee, "DDSketch", 2019).

A sketch counts values in buckets whose width grows geometrically, so each quantile is accurate to within
``RELATIVE_ERROR``. Sketches are merged by summing counts, so the result is independent of partitioning and stored
sketches from different crawls can be combined. A group has at most a few thousand buckets, regardless of row count.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values below 1e-9 are treated as zero.
_ZERO_BUCKET = math.floor(math.log(1e-9, _BUCKET_GROWTH_FACTOR))


def sketch(df: DataFrame, group_cols: Sequence[str], value: Column) -> DataFrame:
    """Build a per-group sketch of the non-negative ``value`` as ``bucket`` and ``count`` columns, ignoring nulls."""
    bucket = F.greatest(
        F.ceil(F.log(value) / math.log(_BUCKET_GROWTH_FACTOR)), F.lit(_ZERO_BUCKET)
    )
    return (
        df.filter(value.isNotNull())
        .groupBy(*group_cols, bucket.alias("bucket"))
        .count()
    )


def merge(sketches_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches by ``group_cols``, summing their bucket counts."""
    return sketches_df.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches_df: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count`` and, for each named quantile, the smallest value whose CDF reaches it."""
    window = Window.partitionBy(*group_cols)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = F.when(
        F.col("bucket") > _ZERO_BUCKET,
        2 * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
    ).otherwise(0.0)
    estimates = [
        F.min(F.when(F.col("reached") >= q, bucket_value)).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        sketches_df.withColumn("reached", cdf)
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("count"), *estimates)
    )
