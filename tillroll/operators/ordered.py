"""Calculations over a globally ordered table, without an unpartitioned window.

The table is split into range partitions of similar size. Window functions run within each partition,
and one boundary value per partition carries the calculation over to the next.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.operators.balance import estimate_task_count
from tillroll.workspace import materialize

_SLICE = "_slice"


def _slice(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None = None
) -> tuple[DataFrame, WindowSpec]:
    """Range-partition ``df`` and return it with a per-partition window. Spark chooses ``num_partitions`` if omitted.

    Partition ids are only stable within one query, so materialize anything derived from them.
    """
    if num_partitions is None:
        partitioned = df.repartitionByRange(*order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
    else:
        # Hash partitioning on the partition id would assign several ranges to some tasks and none to others.
        ranges = df.repartitionByRange(num_partitions, *order_by)
        partitioned = ranges.withColumn(_SLICE, F.spark_partition_id()).repartitionById(
            num_partitions, _SLICE
        )
    return partitioned, Window.partitionBy(_SLICE).orderBy(*order_by)


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    """Add a cumulative sum, including the current row, for each named expression in ``amounts``.

    ``order_by`` must have no ties, and amounts must be non-null. Returns the DataFrame and the grand totals.
    """
    partitioned, window = _slice(df, order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    columns = {
        name: F.sum(amount).over(cumulative_window) for name, amount in amounts.items()
    }
    result = materialize(
        partitioned.withColumns(
            {**columns, "_is_last": F.lead(F.lit(False), default=True).over(window)}
        )
    )
    partition_totals = {
        row[_SLICE]: row
        for row in result.filter("_is_last").select(_SLICE, *amounts).collect()
    }
    partition_ids = range(max(partition_totals, default=0) + 1)
    grand_totals = {}
    for name in amounts:
        subtotals = [
            partition_totals[pid][name] if pid in partition_totals else 0
            for pid in partition_ids
        ]
        *offsets, grand_totals[name] = accumulate(subtotals, initial=0)
        data_type = result.schema[name].dataType
        offset = F.lit([str(value) for value in offsets]).cast(
            f"array<{data_type.simpleString()}>"
        )[F.col(_SLICE)]
        result = result.withColumn(name, F.col(name) + offset)
    return result.drop(_SLICE, "_is_last"), grand_totals


def adjacent_rows(
    df: DataFrame,
    order_by: Sequence[str],
    predicate: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return the pairs of consecutive rows that satisfy ``predicate(previous, current)``.

    ``order_by`` must have no ties. The result has two struct columns, ``previous`` and ``current``. Each task
    buffers its entire partition, so the partition count scales with the input size.
    """
    partitioned, window = _slice(
        df,
        order_by,
        max(estimate_task_count(df), df.sparkSession.sparkContext.defaultParallelism),
    )
    row = F.struct(*df.columns)
    previous = F.col("previous")
    current = F.col("current")
    lagged = partitioned.select(
        _SLICE,
        F.lag(row).over(window).alias("previous"),
        row.alias("current"),
        F.lead(F.lit(False), default=True).over(window).alias("_is_last"),
    )
    candidates = materialize(
        lagged.filter(
            predicate(previous, current) | previous.isNull() | F.col("_is_last")
        )
    )
    pairs = candidates.filter(previous.isNotNull()).select(previous, current)

    first_rows = candidates.filter(previous.isNull()).select(_SLICE, current)
    partition_ids = sorted(pid for (pid,) in first_rows.select(_SLICE).collect())
    if len(partition_ids) > 1:
        next_pid = F.try_element_at(
            F.map_from_arrays(F.lit(partition_ids[:-1]), F.lit(partition_ids[1:])),
            F.col(_SLICE),
        )
        last_rows = candidates.filter("_is_last").select(
            next_pid.alias(_SLICE), current.alias("previous")
        )
        pairs = pairs.unionByName(last_rows.join(first_rows, _SLICE).drop(_SLICE))
    return pairs.filter(predicate(previous, current))
