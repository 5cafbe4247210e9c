"""A small convolutional network over raw bytes.

Each text is split into overlapping chunks. Each chunk passes through a convolution, max pooling and a hidden layer
to produce a logit, and the mean logit over all chunks gives the text's probability. Pooling per chunk lets the
network detect what a span of text lacks, such as diversity, and not only patterns that occur somewhere in the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillroll.llm.batches import segment_offsets

CHUNK_BYTES = 256
CHUNK_OVERLAP = 32

# The byte 0xFF never occurs in UTF-8, so it can safely pad texts shorter than a chunk.
_PAD_BYTE = 0xFF
_NUM_FILTERS = 32
_FILTER_WIDTH = 4
_HIDDEN_UNITS = 32
_POSITIONS_PER_CHUNK = CHUNK_BYTES - _FILTER_WIDTH + 1
# Small enough that a batch's activations fit in the CPU cache.
_CHUNKS_PER_BATCH = 8

_TEXTS_PER_CLASS = 16
_CHUNKS_PER_TEXT = 3
_CROP_PROBABILITY = 0.1
_MIN_CROP_BYTES = 16
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split a text into overlapping rows of ``CHUNK_BYTES``, the last aligned to its end. Short texts are padded."""
    data = np.frombuffer(text.ljust(CHUNK_BYTES, bytes([_PAD_BYTE])), np.uint8)
    last_start = len(data) - CHUNK_BYTES
    starts = [*range(0, last_start, CHUNK_BYTES - CHUNK_OVERLAP), last_start]
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK_BYTES)[starts]


class ByteNetwork(NamedTuple):
    """Network weights. ``filters[k, b]`` holds each filter's weight for byte ``b`` at window offset ``k``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialize a network that predicts a probability of 0.5 for every text."""
        weights = (
            rng.normal(0, 0.01, (_FILTER_WIDTH, 256, _NUM_FILTERS)),
            rng.normal(0, _NUM_FILTERS**-0.5, (_NUM_FILTERS + 2, _HIDDEN_UNITS)),
            np.full(_HIDDEN_UNITS, 0.1),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of class 1 for each full text, independently of the other texts in the batch."""
        chunked_texts = [split_into_chunks(text) for text in texts]
        chunks = np.concatenate(chunked_texts)
        chunk_counts = np.array([len(rows) for rows in chunked_texts])
        batch_starts = range(0, len(chunks), _CHUNKS_PER_BATCH)
        pooled = np.concatenate(
            [
                self._convolve(chunks[i : i + _CHUNKS_PER_BATCH]).max(axis=0)
                for i in batch_starts
            ]
        )
        *_, logits = self._head(pooled, chunks)
        return _sigmoid(
            np.add.reduceat(logits, segment_offsets(chunk_counts)) / chunk_counts
        )

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the mean log loss. Each text must have the same number of consecutive ``chunks``."""
        activations = self._convolve(chunks)
        max_positions = activations.argmax(axis=0)
        features, hidden, logits = self._head(activations.max(axis=0), chunks)
        errors = _sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels
        grad_output = np.repeat(errors, len(chunks) // len(labels)) / len(chunks)
        grad_hidden = np.outer(grad_output, self.output) * (hidden > 0)
        grad_pooled = (grad_hidden @ self.hidden.T)[:, :_NUM_FILTERS]
        grad_filters = np.zeros(self.filters.shape)
        for offset in range(_FILTER_WIDTH):
            input_bytes = np.take_along_axis(chunks, max_positions + offset, axis=1)
            np.add.at(
                grad_filters[offset],
                (input_bytes, np.arange(_NUM_FILTERS)),
                grad_pooled,
            )
        return ByteNetwork(
            grad_filters,
            features.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_output @ hidden,
            grad_output.sum(keepdims=True),
        )

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution activations with shape (positions, chunks, filters)."""
        columns = chunks.T.astype(np.intp, order="C")
        activations = self.filters[0].take(columns[:_POSITIONS_PER_CHUNK], axis=0)
        for offset in range(1, _FILTER_WIDTH):
            activations += self.filters[offset].take(
                columns[offset : offset + _POSITIONS_PER_CHUNK], axis=0
            )
        return activations

    def _head(
        self, pooled: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        features = np.column_stack([pooled, *_pool_size_features(chunks)])
        # Unlike matmul, einsum rounds a row the same way regardless of its position in the batch.
        hidden = np.maximum(
            np.einsum("cf,fh->ch", features, self.hidden) + self.hidden_bias, 0
        )
        return features, hidden, (hidden * self.output).sum(axis=1) + self.output_bias


def train_network(
    texts_by_class: Sequence[Sequence[np.ndarray]], steps: int, seed: int
) -> ByteNetwork:
    """Train a network with AdamW on balanced batches of chunked texts from classes 0 and 1.

    If either class has no texts, there is nothing to discriminate and the untrained network is returned.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    if not all(texts_by_class):
        return network
    labels = np.repeat([0.0, 1.0], _TEXTS_PER_CLASS)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        sampled_texts = [
            texts[i]
            for texts in texts_by_class
            for i in rng.integers(len(texts), size=_TEXTS_PER_CLASS)
        ]
        chunks = np.concatenate(
            [_sample_training_chunks(text, rng) for text in sampled_texts]
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for weights, grad, m, v in zip(
            network, network.gradient(chunks, labels), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network


def _sample_training_chunks(chunks: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample a text's chunks, with random cropping so that long texts also provide short training examples."""
    sampled = chunks[rng.integers(len(chunks), size=_CHUNKS_PER_TEXT)]
    if rng.random() < _CROP_PROBABILITY:
        sampled[
            :, int(_MIN_CROP_BYTES * (CHUNK_BYTES / _MIN_CROP_BYTES) ** rng.random()) :
        ] = _PAD_BYTE
    return sampled


def _pool_size_features(chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the logs of each chunk's fill ratio and distinct-window ratio.

    Max pooling over few distinct windows gives lower values. The hidden layer needs these features to tell
    whether padding or repetition is the cause.
    """
    windows = np.lib.stride_tricks.sliding_window_view(
        chunks, _FILTER_WIDTH, axis=1
    ).view(f"u{_FILTER_WIDTH}")
    num_distinct = np.count_nonzero(np.diff(np.sort(windows[:, :, 0])), axis=1) + 1
    num_filled = np.count_nonzero(chunks != _PAD_BYTE, axis=1) + 1
    return np.log(num_filled / CHUNK_BYTES), np.log(num_distinct / num_filled)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
