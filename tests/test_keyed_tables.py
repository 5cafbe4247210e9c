"""Upserts write only changed data, and compaction keeps the segment count low across repeated updates."""

import random
import uuid

import pyarrow.parquet as pq
import pytest
from tillroll.sinks.segments import count_segments_to_compact

ID_FORMATS = {
    "dated": lambda number: f"O202503{number % 28 + 1:02d}{number:05d}",
    "prefixed": lambda number: f"ORD-2025-{number}",
    "random": lambda number: str(uuid.uuid5(uuid.NAMESPACE_OID, str(number))),
}


@pytest.mark.parametrize(
    "size_of", [lambda rng: 100, lambda rng: int(rng.lognormvariate(5, 2))]
)
def test_segment_count_and_write_amplification_are_logarithmic(size_of):
    rng = random.Random(0)
    segment_sizes = []
    rewritten_size = 0
    max_segments = 0
    for _ in range(10_000):
        segment_sizes.append(size_of(rng))
        if num_to_compact := count_segments_to_compact(segment_sizes):
            segment_sizes[-num_to_compact:] = [sum(segment_sizes[-num_to_compact:])]
            rewritten_size += segment_sizes[-1]
        max_segments = max(max_segments, len(segment_sizes))
    assert max_segments <= 60 and rewritten_size <= 6 * sum(segment_sizes)
