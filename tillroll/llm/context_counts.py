"""Exact counts of how often each byte follows each of its contexts, hash-partitioned into shards.

An *event* is a byte plus all the context that any predictor reads, packed into a long. Its contexts are the last 0 to
4 bytes and the current word prefix, each nested in the next. Events are sharded by their *stem*, the three preceding
bytes, so all counts for their longer contexts are co-located in the same shard. Only contexts of up to two bytes are
broadcast; their number is bounded by the alphabet size. The number of shards scales with the corpus.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import broadcast_with_cloudpickle
from tillroll.operators.balance import join_lookup, shuffle_partitions
from tillroll.workspace import materialize

MAX_CONTEXT_BYTES = 6
WORD_END, TEXT_END = " ", "\n"
ORDERS = (0, 1, 2, 3, 4, MAX_CONTEXT_BYTES)

_SHARD_KEY_BYTES = 3
_CROSS_WORD_CONTEXT_BYTES = 4
_BYTES_PER_BATCH = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Row roles within a shard: a corpus event, the count of a byte after a stem, or a query event to predict.
_SEEN, _AFTER_STEM, _ASKED = range(3)


def extract_events(stream: np.ndarray) -> np.ndarray:
    """Return an event for each byte after the first ``MAX_CONTEXT_BYTES``.

    An event packs the byte, the 4 preceding bytes, and further context from the same word.
    """
    masks = np.array(
        [
            (1 << 8 * (max(length, _CROSS_WORD_CONTEXT_BYTES) + 1)) - 1
            for length in range(1, MAX_CONTEXT_BYTES + 1)
        ]
    )
    events = np.empty(len(stream) - MAX_CONTEXT_BYTES, np.int64)
    for start in range(0, len(events), _BYTES_PER_BATCH):
        batch = stream[start : start + _BYTES_PER_BATCH + MAX_CONTEXT_BYTES]
        positions = np.arange(len(batch), dtype=np.int32)
        last_delimiter = np.maximum.accumulate(
            positions * ((batch == ord(WORD_END)) | (batch == ord(TEXT_END)))
        )
        word_offsets = (positions - last_delimiter)[MAX_CONTEXT_BYTES - 1 : -1]
        windows = np.ndarray(
            len(word_offsets),
            ">i8",
            bytes(7 - MAX_CONTEXT_BYTES) + batch.tobytes(),
            strides=1,
        )
        np.bitwise_and(
            windows,
            masks.take(word_offsets, mode="clip"),
            out=events[start : start + len(word_offsets)],
        )
    return events


def multiplicative_hash(values: np.ndarray) -> np.ndarray:
    """Compute a multiplicative hash. Values of up to n bits never collide in its lowest n bits."""
    return values.view(np.uint64) * _HASH_MULTIPLIER


class BitCounts:
    """Next-byte counts for each hashed context of one order. Bit counts are range sums over the byte counts."""

    def __init__(self, order: int, events: np.ndarray, counts: np.ndarray):
        self._context_mask = (1 << 8 * order) - 1
        self._keys, inverse = np.unique(self._key(events), return_inverse=True)
        self._before = np.concatenate([[0], np.cumsum(np.bincount(inverse, counts))])

    def zeros_and_ones(self, events: np.ndarray) -> np.ndarray:
        """Return each bit's 0 and 1 counts given its context and preceding bits, with shape (2, events, 8)."""
        keys, inverse = np.unique(self._key(events), return_inverse=True)
        bit_masks = (1 << np.arange(7, -1, -1)).astype(np.uint64)[:, None]
        range_starts = keys & ~(2 * bit_masks - 1)
        bounds = [
            np.searchsorted(self._keys, range_starts),
            np.searchsorted(self._keys, range_starts | bit_masks),
            np.searchsorted(
                self._keys, range_starts | (2 * bit_masks - 1), side="right"
            ),
        ]
        return (
            np.diff(self._before.take(bounds), axis=0)
            .astype(np.float32)
            .swapaxes(1, 2)
            .take(inverse, axis=1)
        )

    def _key(self, events: np.ndarray) -> np.ndarray:
        return multiplicative_hash(events >> 8 & self._context_mask) << 8 | (
            events & 0xFF
        ).view(np.uint64)


class Shard(NamedTuple):
    """A shard's corpus ``events`` and their ``counts``, query events (``asked``) and count tables for all ``ORDERS``."""

    events: np.ndarray
    counts: np.ndarray
    asked: np.ndarray
    tables: list[BitCounts]


class ContextCounts:
    """Counts for all contexts, built from a materialized table of distinct ``event`` values and their ``count``."""

    def __init__(self, events: DataFrame, events_per_shard: int = 200_000):
        self.events = events.select("event", "count")
        self._shard_events = events_per_shard
        self._after_stems = materialize(_aggregate_to_order(events, _SHARD_KEY_BYTES))
        low_order_counts = _sort_by_context(
            _aggregate_to_order(self._after_stems, _SHARD_KEY_BYTES - 1).toArrow()
        )
        self._short = broadcast_with_cloudpickle(
            events.sparkSession,
            [BitCounts(order, *low_order_counts) for order in range(_SHARD_KEY_BYTES)],
        )

    def per_shard(
        self,
        func: Callable[[Shard], pa.Table],
        schema: str,
        queries: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to every shard. Each ``event`` in ``queries`` is routed to the shard that holds its counts."""
        low_order_tables = self._short

        def process_shard(rows: pa.Table) -> pa.Table:
            corpus_counts, stem_counts, (query_events, _) = (
                _sort_by_context(rows.filter(pc.equal(rows["role"], role)))
                for role in (_SEEN, _AFTER_STEM, _ASKED)
            )
            high_order_tables = [
                BitCounts(order, *corpus_counts)
                for order in ORDERS
                if order > _SHARD_KEY_BYTES
            ]
            return func(
                Shard(
                    *corpus_counts,
                    query_events,
                    [
                        *low_order_tables.value,
                        BitCounts(_SHARD_KEY_BYTES, *stem_counts),
                        *high_order_tables,
                    ],
                )
            )

        tagged = _tag_with_role(self.events, _SEEN)
        if queries is not None:
            tagged = tagged.union(
                _tag_with_role(queries.withColumn("count", F.lit(0)), _ASKED)
            )
        sharded = self._dealt(tagged).repartition(
            shuffle_partitions(tagged.sparkSession), "shard"
        )
        return sharded.groupBy("shard").applyInArrow(process_shard, schema)

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Assign a ``shard``. Skewed stems are salted by the preceding byte, with their counts replicated per salt."""
        stem_sizes = materialize(df.groupBy("stem").count())
        num_shards = math.ceil(
            (stem_sizes.agg(F.sum("count")).first()[0] or 1) / self._shard_events
        )
        required_salts = F.least(
            F.ceil(F.col("count") / self._shard_events), F.lit(256)
        )
        skewed_stems = materialize(
            stem_sizes.select("stem", required_salts.alias("slices")).filter(
                "slices > 1"
            )
        )
        joined = join_lookup(
            df.union(_tag_with_role(self._after_stems, _AFTER_STEM)),
            skewed_stems,
            "stem",
            "left",
        )

        num_salts = F.coalesce("slices", F.lit(1))
        event_salt = F.shiftright("event", 8 * (_SHARD_KEY_BYTES + 1)) % 256 % num_salts
        salts = F.when(
            F.col("role") == _AFTER_STEM, F.sequence(F.lit(0), num_salts - 1)
        ).otherwise(F.array(event_salt))
        shard = (
            F.pmod(F.xxhash64("stem"), F.lit(num_shards)) + F.col("slice")
        ) % num_shards
        return joined.withColumn("slice", F.explode(salts)).select(
            "event", "count", "role", shard.alias("shard")
        )


def _aggregate_to_order(events: DataFrame, order: int) -> DataFrame:
    """Truncate each event's context to its last ``order`` bytes and sum the counts."""
    truncated_event = F.col("event") % (1 << 8 * (order + 1))
    return events.groupBy(truncated_event.alias("event")).agg(
        F.sum("count").alias("count")
    )


def _tag_with_role(events: DataFrame, role: int) -> DataFrame:
    stem = F.shiftright("event", 8) % (1 << 8 * _SHARD_KEY_BYTES)
    return events.select(
        "event", "count", F.lit(role).cast("byte").alias("role"), stem.alias("stem")
    )


def _sort_by_context(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return events and counts sorted by reversed event bytes, so the result is independent of input order."""
    events = rows["event"].to_numpy()
    sort_indices = np.argsort(events.byteswap())
    return events[sort_indices], rows["count"].to_numpy()[sort_indices]
