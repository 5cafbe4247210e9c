"""Version resolution and compaction policy for segmented tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.balance import join_lookup

VERSION_COLUMN = "_version"
TOMBSTONE_COLUMN = "_removed"

_COMPACTION_SIZE_RATIO = 6


def count_segments_to_compact(sizes: Sequence[int]) -> int:
    """Return how many of the newest segments to compact.

    Picks the longest run whose total size is at least ``_COMPACTION_SIZE_RATIO`` times that of its oldest segment.
    This keeps both write amplification and the segment count logarithmic.
    """
    eligible_counts = (
        count
        for count in range(len(sizes), 1, -1)
        if sum(sizes[-count:]) >= _COMPACTION_SIZE_RATIO * sizes[-count]
    )
    return next(eligible_counts, 0)


def get_latest_versions(
    df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows superseded by a higher version of their key in ``updates_df``. Rows with null keys are always kept."""
    max_versions_df = updates_df.groupBy(*keys).agg(
        F.max(VERSION_COLUMN).alias("_latest")
    )
    return (
        join_on_keys(df, max_versions_df, keys, "left")
        .filter(f"{VERSION_COLUMN} >= coalesce(_latest, 0)")
        .select(*df.columns)
    )


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Filter out tombstones and drop the version and tombstone columns."""
    return df.filter(~F.col(TOMBSTONE_COLUMN)).drop(VERSION_COLUMN, TOMBSTONE_COLUMN)


def join_on_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on a single key, which may be skewed, or on a composite key, which is assumed to identify one row."""
    return (
        join_lookup(df, lookup_df, keys[0], how)
        if len(keys) == 1
        else df.join(lookup_df, list(keys), how)
    )
