"""A byte-level language model using logistic context mixing (Mahoney, "Adaptive weighing of context models", 2005).

Each byte is predicted bit by bit. Six predictors look up the 0 and 1 counts for their hashed context: the last 0 to 4
bytes, and the current word prefix. A mixer computes a weighted sum of their log-odds, with a gate selecting the weight
set by bit position and by the confidence of the longest contexts. An adaptive probability map then refines the sum.

Spark aggregates the counts over the whole corpus, without pruning. The mixer and the map are trained online on each
shard from ``context_counts``, and the weights are averaged across shards. Both are frozen during scoring, so a text's
score does not depend on the texts around it. Identical events cost the same number of bits, which lets both training
and scoring work on distinct events rather than on every byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.context_counts import (
    ORDERS,
    BitCounts,
    ContextCounts,
    Shard,
    multiplicative_hash,
)

# Costs are fixed-point integers with this many units per bit, so totals do not depend on summation order.
UNITS_PER_BIT = 1 << 18
MISSING_COST = -1

_PRIOR_COUNT = np.float32(0.2)
_CONFIDENCE_LEVELS = np.array([0.5, 4, 32, 512], np.float32)
_NUM_GATES = 8 * (len(_CONFIDENCE_LEVELS) + 1) ** 2
_MAP_LIMIT = 12
_MAP_POINTS = 2 * _MAP_LIMIT + 2
_NUM_MIXER_WEIGHTS = _NUM_GATES * len(ORDERS)

_LEARNING_RATE = 0.05
_EVENTS_PER_UPDATE = 256
_EVENTS_PER_BATCH = 4096
_LEVELS_PER_DOUBLING = 8
_CACHE_INDEX_BITS = 21


class Predictions(NamedTuple):
    """Per event and bit: the predictors' log-odds of a 1, the weight set index, the bit prefix and the target bit."""

    log_odds: np.ndarray
    gates: np.ndarray
    prefixes: np.ndarray
    bits: np.ndarray


class Mixer:
    """Gated logistic mixer. One array holds the mixer weights, followed by the adaptive map's corrections."""

    def __init__(self, weights: np.ndarray | None = None):
        initial_weights = np.concatenate(
            [np.full(_NUM_MIXER_WEIGHTS, 1 / len(ORDERS)), np.zeros(256 * _MAP_POINTS)]
        )
        self.weights = initial_weights if weights is None else weights
        self.evidence = np.full(len(initial_weights), 0.01)

    def cost(self, predictions: Predictions) -> np.ndarray:
        """Return the code length of each event's byte, in bits."""
        log_odds, _, _ = self._predict(predictions)
        return np.log2(1 + np.exp(log_odds * (1 - 2 * predictions.bits))).sum(axis=1)

    def learn(self, predictions: Predictions, sample_weights: np.ndarray) -> None:
        """Predict the bits, then apply one AdaGrad update to the active weights."""
        log_odds, map_index, fraction = self._predict(predictions)
        error = (1 / (1 + np.exp(-log_odds)) - predictions.bits) * sample_weights[
            :, None
        ]
        weight_indices = predictions.gates[..., None] * len(ORDERS) + np.arange(
            len(ORDERS)
        )
        grad = np.bincount(
            np.concatenate([weight_indices, map_index, map_index + 1], axis=None),
            np.concatenate(
                [
                    error[..., None] * predictions.log_odds,
                    error * (1 - fraction),
                    error * fraction,
                ],
                axis=None,
            ),
            len(self.weights),
        )
        self.evidence += grad**2
        self.weights -= _LEARNING_RATE * grad / np.sqrt(self.evidence)

    def _predict(
        self, predictions: Predictions
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the refined log-odds, the lower map point's index and the upper point's interpolation weight."""
        weight_sets = self.weights[:_NUM_MIXER_WEIGHTS].reshape(_NUM_GATES, -1)
        mixed = np.einsum(
            "ebp,ebp->eb",
            weight_sets.take(predictions.gates, axis=0),
            predictions.log_odds,
        )
        fraction, bucket = np.modf(np.clip(mixed, -_MAP_LIMIT, _MAP_LIMIT) + _MAP_LIMIT)
        map_index = (
            _NUM_MIXER_WEIGHTS
            + predictions.prefixes * _MAP_POINTS
            + bucket.astype(np.int64)
        )
        return (
            mixed
            + self.weights[map_index] * (1 - fraction)
            + self.weights[map_index + 1] * fraction,
            map_index,
            fraction,
        )


class CostLookup:
    """Lookup table from ``event`` to ``cost``, for use in tasks."""

    def __init__(self, costs: pa.Table):
        sorted_costs = costs.sort_by("event")
        # Append a sentinel above all events to keep every search result in bounds.
        self._events = np.append(
            sorted_costs["event"].to_numpy(), np.iinfo(np.int64).max
        )
        self._costs = np.append(sorted_costs["cost"].to_numpy(), np.int32(MISSING_COST))

    def look_up(self, events: np.ndarray) -> np.ndarray:
        """Return each event's cost, or ``MISSING_COST`` if not found. Recent results are kept in a fixed-size cache."""
        cached_events, cached_costs = self._memo
        costs = cached_costs.take(slots := _cache_slots(events))
        miss_indices = np.flatnonzero(cached_events.take(slots) != events)
        new_events, inverse = np.unique(events[miss_indices], return_inverse=True)
        positions = np.searchsorted(self._events, new_events)
        new_costs = np.where(
            self._events[positions] == new_events, self._costs[positions], MISSING_COST
        )
        (
            cached_events[_cache_slots(new_events)],
            cached_costs[_cache_slots(new_events)],
        ) = (new_events, new_costs)
        costs[miss_indices] = new_costs[inverse]
        return costs

    @cached_property
    def _memo(self) -> tuple[np.ndarray, np.ndarray]:
        return np.full(1 << _CACHE_INDEX_BITS, -1), np.zeros(
            1 << _CACHE_INDEX_BITS, np.int32
        )


@dataclass
class ContextMixingModel:
    """A trained model. Its probabilities sum to one over the 256 values of an event's last byte."""

    counts: ContextCounts
    mixer: Mixer

    def costs(self, events: DataFrame) -> DataFrame:
        """Compute the ``cost`` of each distinct ``event`` in a materialized table, including unseen events."""
        mixer = self.mixer

        def score_shard(shard: Shard) -> pa.Table:
            bits = np.concatenate(
                [[], *map(mixer.cost, _iter_predictions(shard.tables, shard.asked))]
            )
            return pa.table(
                {
                    "event": shard.asked,
                    "cost": np.rint(bits * UNITS_PER_BIT).astype(np.int32),
                }
            )

        return self.counts.per_shard(score_shard, "event long, cost int", events)

    def frequent_costs(self, limit: int) -> CostLookup:
        """Build a cost lookup for at most ``limit`` of the corpus's most frequent events."""
        events = self.counts.events
        frequency_bucket = F.floor(F.log2("count") * _LEVELS_PER_DOUBLING)
        bucket_sizes = dict(
            sorted(events.groupBy(frequency_bucket).count().collect(), reverse=True)
        )
        top_buckets = [
            bucket
            for bucket, total in zip(bucket_sizes, accumulate(bucket_sizes.values()))
            if total <= limit
        ]
        return CostLookup(
            self.costs(events.filter(frequency_bucket.isin(top_buckets))).toArrow()
        )


def fit_context_mixing(events: DataFrame) -> ContextMixingModel:
    """Fit a model on a materialized table of distinct ``event`` values and their ``count``.

    If the table is empty, every byte costs 8 bits.
    """
    counts = ContextCounts(events)
    shard_weights = counts.per_shard(_train_mixer, "at long, weight double, say double")
    avg_weights = sorted(
        shard_weights.groupBy("at")
        .agg(F.expr("round(sum(weight * say) / sum(say), 6)"))
        .collect()
    )
    return ContextMixingModel(
        counts,
        Mixer(np.array([weight for _, weight in avg_weights]) if avg_weights else None),
    )


def _iter_predictions(
    tables: list[BitCounts], events: np.ndarray, leave_out: bool = False
) -> Iterator[Predictions]:
    """Yield the predictors' outputs in batches. ``leave_out`` uses leave-one-out counts for each event."""
    for start in range(0, len(events), _EVENTS_PER_BATCH):
        batch = events[start : start + _EVENTS_PER_BATCH]
        with_sentinel = (batch & 0xFF | 0x100)[:, None]
        prefixes = with_sentinel >> np.arange(8, 0, -1)
        bits = (with_sentinel >> np.arange(7, -1, -1) & 1).astype(np.int8)
        zeros, ones = np.stack(
            [table.zeros_and_ones(batch) for table in tables], axis=1
        )
        if leave_out:
            zeros, ones = zeros - (1 - bits), ones - bits
        order4_confidence, word_confidence = np.searchsorted(
            _CONFIDENCE_LEVELS, zeros[-2:] + ones[-2:]
        )
        gates = (
            order4_confidence * (len(_CONFIDENCE_LEVELS) + 1) + word_confidence
        ) * 8 + np.arange(8)
        log_odds = np.stack(
            np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT)), axis=-1
        )
        yield Predictions(
            log_odds, gates.astype(np.int16), prefixes.astype(np.int16), bits
        )


def _train_mixer(shard: Shard) -> pa.Table:
    mixer = Mixer()
    if len(shard.events):
        fields = [
            np.concatenate(batches)
            for batches in zip(
                *_iter_predictions(shard.tables, shard.events, leave_out=True)
            )
        ]
        # Split frequent events into repeats weighted by at most the mean count, shuffled across the training pass.
        event_weights = shard.counts / shard.counts.mean()
        repeats = np.ceil(event_weights).astype(np.int64)
        shuffled_indices = np.random.default_rng(0).permutation(
            np.repeat(np.arange(len(event_weights)), repeats)
        )
        for start in range(0, len(shuffled_indices), _EVENTS_PER_UPDATE):
            indices = shuffled_indices[start : start + _EVENTS_PER_UPDATE]
            mixer.learn(
                Predictions(*(field.take(indices, axis=0) for field in fields)),
                event_weights[indices] / repeats[indices],
            )
    return pa.table(
        {
            "at": np.arange(len(mixer.weights)),
            "weight": mixer.weights,
            "say": mixer.evidence,
        }
    )


def _cache_slots(events: np.ndarray) -> np.ndarray:
    return (multiplicative_hash(events) >> 64 - _CACHE_INDEX_BITS).view(np.int64)
