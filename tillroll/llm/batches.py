"""Broadcast and batching helpers for code that runs on executors."""

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

_MAX_BATCH_TEXT_BYTES = 1 << 20


class _CloudpickleWrapper:
    def __init__(self, value):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_with_cloudpickle(spark: SparkSession, value) -> Broadcast:
    """Broadcast this library's objects to executors that may not have it installed. Read the value only in tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + limit, side="right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def slice_by_text_bytes(
    texts: pa.Array, limit: int = _MAX_BATCH_TEXT_BYTES
) -> Iterator[slice]:
    """Return row slices of up to ``limit`` bytes of text, so working arrays do not grow with Spark's batch size."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def split_batches(
    batches: Iterator[pa.RecordBatch],
    column: str = "text",
    limit: int = _MAX_BATCH_TEXT_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds up to ``limit`` bytes of ``column``."""
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch[column], limit):
            yield batch[row_slice]


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def enumerate_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within it, given the lengths of consecutive segments."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - segment_offsets(lengths)[segment_ids],
    )
