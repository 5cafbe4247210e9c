"""Balance work across tasks: skewed joins on hot keys, and CPU-heavy parsing of small inputs."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Salting the most frequent keys leaves no other key with more than 1/_MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 200
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_MIN_SPLIT_BYTES = 4 << 20
# On-disk bytes per task. During sorting and grouping, rows take dozens of times their Parquet size.
_TARGET_TASK_BYTES = 8 << 20
_MIN_TASK_BYTES = 256 << 10
_MANY_TASKS = 10_000


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def source_bytes(df: DataFrame) -> int | None:
    """Return the total size of the source tables of ``df``, or ``None`` if any is unknown. Joins do not inflate it."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )
    return (
        total_bytes
        if total_bytes < df.sparkSession._jconf.defaultSizeInBytes()
        else None
    )


def estimate_task_count(df: DataFrame, expansion: int = 1) -> int:
    """Estimate the task count for a stage that holds all its rows in memory, scaling with input size.

    By default, Spark coalesces shuffle partitions by compressed size, regardless of the next stage's memory needs.
    ``expansion`` is the approximate number of output rows per input row.
    """
    spark = df.sparkSession
    input_bytes = source_bytes(df)
    if input_bytes is None:
        return shuffle_partitions(spark)
    min_tasks = min(
        spark.sparkContext.defaultParallelism, input_bytes // _MIN_TASK_BYTES + 1
    )
    return min(
        max(ceil(input_bytes * expansion / _TARGET_TASK_BYTES), min_tasks),
        max(shuffle_partitions(spark), _MANY_TASKS),
    )


def repartition_by_size(df: DataFrame, *keys: str, expansion: int = 1) -> DataFrame:
    """Repartition into ``estimate_task_count`` partitions by ``keys``, which must not be skewed."""
    return df.repartition(estimate_task_count(df, expansion), *keys)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def split_bytes(spark: SparkSession) -> int:
    """Return the session's maximum bytes per partition when reading files."""
    return spark._jconf.filesMaxPartitionBytes()


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return up to ``_MAX_HOT_KEYS`` of a column's most frequent values, estimated from a sample."""
    sample_counts = (
        df.select(key).dropna().sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    frequent_keys = sample_counts.filter(F.col("count") >= _MIN_SAMPLED_ROWS).orderBy(
        F.desc("count"), key
    )
    return [row[key] for row in frequent_keys.take(_MAX_HOT_KEYS)]


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform a skew-aware ``facts.join(lookup, key, how)``, where a few join keys may hold most fact rows.

    A lookup table within the session's broadcast threshold is broadcast, so the fact table is not shuffled.
    Otherwise, fact rows with hot or null keys are salted and lookup rows with hot keys are replicated
    once per salt value. The choice of hot keys affects only partitioning, never the result.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        keys_like: A table that has the same hot keys and is cheaper to scan than ``facts``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, how)
    num_salts = shuffle_partitions(facts.sparkSession)
    is_hot = F.col(key).isin(
        find_hot_keys(facts if keys_like is None else keys_like, key)
    )
    # Salt by partition id because, unlike a random salt, it is stable across task retries.
    salt = F.when(
        is_hot | F.col(key).isNull(), F.spark_partition_id() % num_salts
    ).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    joined = facts.withColumn("_salt", salt).join(
        lookup.withColumn("_salt", exploded_salts), [key, "_salt"], how
    )
    return joined.drop("_salt")


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` across all cores if it is too small for Spark to create that many input splits.

    Intended for rows that take much longer to parse or explode than to read. Large DataFrames are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if estimated_bytes(df) < num_cores * _MIN_SPLIT_BYTES
        else df
    )
