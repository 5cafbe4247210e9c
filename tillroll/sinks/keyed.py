"""A merge-on-read table that supports upserts by key, writing only the changed keys.

Each upsert appends a segment, and readers resolve each key from the latest segment that contains it. Any key format
is supported. Segments are sorted by key, so lookups over a narrow key range, such as recent IDs, skip most
historical data using Parquet statistics.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.balance import fits_broadcast
from tillroll.sinks.segments import (
    TOMBSTONE_COLUMN,
    join_on_keys,
    get_latest_versions,
    drop_tombstones,
)
from tillroll.sinks.store import Store
from tillroll.workspace import materialize


class KeyedTable:
    """A keyed table, readable through ``Store.read`` like any other table. A key may have multiple rows."""

    def __init__(self, store: Store, name: str, keys: Sequence[str]):
        self.keys = list(keys)
        self._store = store
        self._name = name

    @property
    def exists(self) -> bool:
        """Whether the table has ever been written to."""
        return self._name in self._store

    def read(self) -> DataFrame:
        """Return all current rows."""
        return self._store.read(self._name)

    def find(
        self,
        lookup_df: DataFrame,
        like: DataFrame | None = None,
        mostly_new: bool = False,
    ) -> DataFrame:
        """Return the current rows that match ``lookup_df`` on the key columns it contains.

        The result has the columns of ``like``, defaulting to those of ``lookup_df``, which is evaluated twice.
        Set ``mostly_new`` when few lookup keys are expected to exist. The key columns are then joined on their own
        first, which avoids shuffling unmatched stored rows in full.
        """
        like = lookup_df if like is None else like
        if not self.exists:
            return like.limit(0)
        join_keys = [key for key in self.keys if key in lookup_df.columns]
        min_key, max_key = lookup_df.agg(
            F.min(join_keys[0]), F.max(join_keys[0])
        ).first()
        in_range_df = self._store.segments(self._name, self.keys).filter(
            F.col(join_keys[0]).between(min_key, max_key)
        )
        keys_df = lookup_df.select(*join_keys).distinct()
        if mostly_new and not fits_broadcast(keys_df):
            keys_df = materialize(
                keys_df.join(
                    in_range_df.select(*join_keys).distinct(), join_keys, "left_semi"
                )
            )
        versions_df = materialize(
            join_on_keys(in_range_df, keys_df, join_keys, "left_semi")
        )
        if len(self._store.paths(self._name)) > 1:
            versions_df = get_latest_versions(versions_df, versions_df, self.keys)
        return drop_tombstones(versions_df).select(*like.columns)

    def upsert(self, df: DataFrame, removed: DataFrame | None = None) -> None:
        """Replace all rows for the keys in ``df`` and delete any other keys in ``removed``.

        Rows with null keys are always appended.
        """
        changes_df = df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        if removed is not None and self.exists:
            tombstones_df = removed.select(
                *self.keys, F.lit(True).alias(TOMBSTONE_COLUMN)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._store.add_segment(self._name, changes_df, self.keys)
