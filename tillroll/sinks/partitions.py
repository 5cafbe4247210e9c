"""Updating a stored table of totals per period by rewriting only the periods that a batch falls in."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.sinks.store import Partitioning, Store


def partition_by_day(column: str) -> Partitioning:
    """One partition per date."""
    return Partitioning("day", F.col(column))


def partition_by_month(column: str) -> Partitioning:
    """One partition per month of a date or time."""
    return Partitioning("month", month_start(F.col(column).cast("date")))


def get_partition_values(rows: DataFrame, partitioning: Partitioning) -> set[str]:
    """The partitions that rows fall in. Their number is bounded by the partitioning, not by the rows."""
    return {
        label
        for (label,) in rows.select(partitioning.value.cast("string"))
        .distinct()
        .collect()
    }


class AffectedPartitions:
    """The partitions that a batch has rows in, across all tables of a store that are partitioned alike.

    A partition is a folder, not a task: however large it is, all tasks share in reading and writing it.
    """

    def __init__(self, store: Store, batch: DataFrame, partitioning: Partitioning):
        self._store = store
        self._batch = batch
        self._partitioning = partitioning

    @cached_property
    def _labels(self) -> set[str]:
        return get_partition_values(self._batch, self._partitioning)

    def with_stored(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows``, together with the stored rows of these partitions."""
        return (
            self._store.read(name, self._labels).unionByName(rows)
            if name in self._store
            else rows
        )

    def replace(self, name: str, rows: DataFrame) -> None:
        """Make ``rows`` the whole content of these partitions, in few files each."""
        column, value = self._partitioning
        clustered = (
            rows.withColumn(column, value).hint("rebalance", column).drop(column)
        )
        only = self._labels if name in self._store else None
        self._store.replace_partitions(name, clustered, self._partitioning, only)
