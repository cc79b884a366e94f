"""A small convolutional network that predicts a single probability from a text's UTF-8 bytes.

The text is split into overlapping chunks. Each chunk passes through a convolution, max pooling and a hidden layer to
produce a logit, and the text's logit is the mean over its chunks. Each byte has an extra input channel that flags
whether the last four bytes repeat a recent sequence, because the filters are linear and cannot detect repetition on
their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm import ragged

CHUNK_BYTES = 256
CHUNK_STRIDE = 224

_REPEAT_LOOKBACK = 24
# Input ids: 256 byte values, the same 256 with the repeat flag set, and padding for texts shorter than a chunk.
_PADDING = 512
# Sized so that a batch's activations fit in the CPU cache.
_CHUNKS_PER_BATCH = 24
_TEXTS_PER_STEP = 32


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return input ids indexed by (position, chunk) and each text's chunk offsets. The last chunk is end-aligned."""
    content, offsets = ragged.unpack(texts)
    lengths = np.diff(offsets)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    n_chunks = -(-last_starts // CHUNK_STRIDE) + 1
    chunk_offsets = ragged.lengths_to_offsets(n_chunks)
    text_indices = ragged.offsets_to_row_indices(chunk_offsets)
    starts = offsets[text_indices] + np.minimum(
        CHUNK_STRIDE * ragged.expand_spans(0, n_chunks), last_starts[text_indices]
    )
    inputs = sliding_window_view(np.pad(content, (0, CHUNK_BYTES)), CHUNK_BYTES)[
        starts
    ].T.copy()
    is_repeat = np.zeros(inputs.shape, bool)
    for distance in range(1, _REPEAT_LOOKBACK + 1):
        matches = inputs[distance:] == inputs[:-distance]
        matches = matches[1:] & matches[:-1]
        is_repeat[distance + 3 :] |= matches[2:] & matches[:-2]
    inputs = inputs + (is_repeat.astype(np.uint16) << 8)
    inputs[np.arange(CHUNK_BYTES)[:, None] >= lengths[text_indices]] = _PADDING
    return inputs, chunk_offsets


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class ByteNetwork(NamedTuple):
    """Network weights. `filters[kernel position, input id, filter]` is a convolution kernel over one-hot inputs."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        prior: float,
        rng: np.random.Generator,
        kernel_size: int = 5,
        n_filters: int = 16,
    ) -> ByteNetwork:
        """Initialize a network with random features that predicts `prior` for every text."""
        weights = (
            rng.normal(scale=0.05, size=(kernel_size, _PADDING + 1, n_filters)),
            rng.normal(scale=n_filters**-0.5, size=(n_filters, 2 * n_filters)),
            np.zeros(2 * n_filters),
            np.zeros(2 * n_filters),
            np.log([prior / (1 - prior)]),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def _convolve(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield activations indexed by (window, chunk, filter), one batch of chunks at a time."""
        n_windows = CHUNK_BYTES - len(self.filters) + 1
        for start in range(0, inputs.shape[1], _CHUNKS_PER_BATCH):
            batch = inputs[:, start : start + _CHUNKS_PER_BATCH].astype(np.intp)
            activations = self.filters[0].take(batch[:n_windows], axis=0)
            for position in range(1, len(self.filters)):
                activations += self.filters[position].take(
                    batch[position : position + n_windows], axis=0
                )
            yield activations

    def _combine(
        self, pooled: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations of each chunk and the predicted probability of each text."""
        hidden = np.tanh(pooled @ self.hidden + self.hidden_bias)
        logits = ragged.row_totals(hidden @ self.output, offsets) / np.diff(offsets)
        return hidden, _sigmoid(logits + self.output_bias)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        inputs, offsets = chunk_texts(texts)
        pooled = np.concatenate(
            [activations.max(0) for activations in self._convolve(inputs)]
        )
        return self._combine(pooled.astype(np.float64), offsets)[1]

    def gradient(self, texts: pa.Array, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the mean cross-entropy. Max pooling backpropagates only through the argmax window."""
        inputs, offsets = chunk_texts(texts)
        pooled_batches = [
            (activations.max(0), activations.argmax(0))
            for activations in self._convolve(inputs)
        ]
        pooled, max_indices = map(np.concatenate, zip(*pooled_batches))
        hidden, probabilities = self._combine(pooled, offsets)
        n_chunks = np.diff(offsets)
        grad_logits = np.repeat(
            (probabilities - labels) / (len(labels) * n_chunks), n_chunks
        )
        grad_hidden = np.outer(grad_logits, self.output) * (1 - hidden**2)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_filters = np.zeros(self.filters.shape)
        chunk_indices, filter_indices = np.indices(max_indices.shape)
        for position, grad_slice in enumerate(grad_filters):
            np.add.at(
                grad_slice,
                (inputs[max_indices + position, chunk_indices], filter_indices),
                grad_pooled,
            )
        return ByteNetwork(
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(0),
            grad_logits @ hidden,
            grad_logits.sum(keepdims=True),
        )


def fit_network(
    texts: pa.Array,
    labels: np.ndarray,
    steps: int,
    seed: int = 0,
    learning_rate: float = 0.02,
) -> ByteNetwork:
    """Train a network with Adam on texts labelled 0 or 1. With no training examples, it predicts 0.75 for every text.

    Each step reads its sampled texts in full, since a label applies to a whole text rather than to each chunk.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained((labels.sum() + 3) / (len(labels) + 4), rng)
    first_moments, second_moments = (
        [np.zeros(weights.shape) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1 if len(labels) else 0):
        batch_indices = rng.choice(
            len(labels), min(_TEXTS_PER_STEP, len(labels)), replace=False
        )
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        grads = network.gradient(texts.take(batch_indices), labels[batch_indices])
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            # The large epsilon keeps rare bytes, whose gradients are tiny, from getting large weights.
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
    return network
