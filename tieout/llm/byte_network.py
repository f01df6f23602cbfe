"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. The bytes of each chunk are embedded, convolved and
max-pooled, then passed through a hidden layer. The mean and maximum of the hidden activations
across a text's chunks feed an output layer that produces one probability.

The filters are too narrow to detect repetition, so a learned vector is added to the embedding of
each byte that starts a repeated n-gram within its chunk, regardless of the n-gram's content.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tieout.llm.arrays import counts_to_offsets, enumerate_groups, flatten_bytes, mix64

CHUNK_BYTES = 256
OVERLAP_BYTES = 16
FILTER_BYTES = 5
N_FILTERS = 24
EMBEDDING_DIM = 8
HIDDEN_DIM = 16

# Token ID used to pad texts shorter than one chunk.
PADDING_ID = 256

# A byte is flagged as a repeat if the 8-byte n-gram starting there has at least this many earlier
# occurrences in its chunk. Normal prose repeats words, but rarely this often.
MIN_PRIOR_OCCURRENCES = 3

# Texts sampled per class in each training step, and the maximum random chunks sampled per text.
# Sampling bounds the cost of a step and keeps the network from memorising whole training texts.
TEXTS_PER_CLASS = 16
CHUNKS_PER_TEXT = 8
LEARNING_RATE = 0.01


class ByteNetwork(NamedTuple):
    """The weights of the network."""

    embedding: np.ndarray
    echo: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each full text. Nulls are treated as empty."""
        chunks, offsets = split_into_chunks(texts)
        pooled = np.concatenate(
            [conv_out.max(axis=2) for conv_out in self._responses(chunks)]
        )
        return self._judge(self._describe(pooled), offsets)[1]

    def gradients(
        self, chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Self:
        """Backpropagate the mean cross-entropy loss over chunked texts and return the gradients."""
        argmax = np.concatenate(
            [conv_out.argmax(axis=2) for conv_out in self._responses(chunks)]
        )
        peak_idx = np.arange(len(chunks))[:, None, None], argmax[
            :, :, None
        ] + np.arange(FILTER_BYTES)
        peak_bytes = chunks[peak_idx]
        peak_repeats = flag_repeated_ngrams(chunks)[peak_idx]
        embedded = self.embedding[peak_bytes] + peak_repeats[..., None] * self.echo
        peak_inputs = embedded.reshape(len(chunks), N_FILTERS, -1)
        pooled = (peak_inputs * self.filters).sum(axis=2)
        activations = self._describe(pooled)
        features, probabilities = self._judge(activations, offsets)

        grad_logits = (probabilities - labels) / len(labels)
        text_idx, _ = enumerate_groups(np.diff(offsets))
        is_max = activations == features[text_idx, HIDDEN_DIM:]
        max_weights = (
            is_max / np.add.reduceat(is_max, offsets[:-1], dtype=int)[text_idx]
        )
        mean_weights = 1 / np.diff(offsets)[text_idx, None]
        jacobian = (
            self.output[:HIDDEN_DIM] * mean_weights
            + self.output[HIDDEN_DIM:] * max_weights
        )
        grad_hidden = grad_logits[text_idx, None] * jacobian * (1 - activations**2)
        grad_pooled = (grad_hidden @ self.hidden.T)[:, :, None]
        flat_idx = peak_bytes[..., None].astype(int) * EMBEDDING_DIM + np.arange(
            EMBEDDING_DIM
        )
        grad_inputs = (grad_pooled * self.filters).ravel()
        return ByteNetwork(
            np.bincount(flat_idx.ravel(), grad_inputs, self.embedding.size).reshape(
                -1, EMBEDDING_DIM
            ),
            grad_inputs.reshape(embedded.shape)[peak_repeats].sum(axis=0),
            (grad_pooled * peak_inputs).sum(axis=0),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ features,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the convolution outputs for each cache-sized batch of chunks."""
        table = np.vstack([self.embedding, self.embedding + self.echo])
        for start in range(0, len(chunks), 16):
            batch = chunks[start : start + 16]
            embedded = table.take(
                batch + flag_repeated_ngrams(batch) * len(self.embedding), axis=0
            )
            flat = embedded.reshape(len(embedded), -1)
            windows = sliding_window_view(flat, FILTER_BYTES * EMBEDDING_DIM, axis=1)[
                :, ::EMBEDDING_DIM
            ]
            yield self.filters @ np.ascontiguousarray(windows).transpose(0, 2, 1)

    def _describe(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled.astype(np.float64) @ self.hidden + self.hidden_bias)

    def _judge(
        self, activations: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        mean = np.add.reduceat(activations, offsets[:-1]) / np.diff(offsets)[:, None]
        features = np.hstack([mean, np.maximum.reduceat(activations, offsets[:-1])])
        return features, 1 / (1 + np.exp(-(features @ self.output + self.output_bias)))


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping chunks and per-text offsets. A text's last chunk is aligned to its end."""
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    stride = CHUNK_BYTES - OVERLAP_BYTES
    counts = 1 - (-last_starts // stride)
    text_idx, chunk_idx = enumerate_groups(counts)
    starts = offsets[text_idx] + np.minimum(chunk_idx * stride, last_starts[text_idx])
    padded = np.append(data, np.zeros(CHUNK_BYTES, np.uint8))
    chunks = sliding_window_view(padded, CHUNK_BYTES)[starts].astype(np.int16)
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_idx, None]] = PADDING_ID
    return chunks, counts_to_offsets(counts)


def flag_repeated_ngrams(chunks: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a frequently repeated n-gram within their chunk."""
    data = np.ascontiguousarray(chunks, np.uint8)
    n_positions = CHUNK_BYTES - 7
    ngrams = np.ndarray((len(data), n_positions), "<u8", data, strides=(CHUNK_BYTES, 1))
    # Pack the position into the low bits so that a single sort orders by hash, then position.
    sorted_keys = np.sort(mix64(ngrams) << 16 | np.arange(n_positions, dtype=np.uint64))
    later = sorted_keys[:, MIN_PRIOR_OCCURRENCES:]
    earlier = sorted_keys[:, :-MIN_PRIOR_OCCURRENCES]
    rows, ranks = np.nonzero((later ^ earlier) < 2**16)
    is_repeat = np.zeros(chunks.shape, bool)
    is_repeat[rows, later[rows, ranks].astype(np.uint16)] = True
    return is_repeat & (chunks != PADDING_ID)


def init_network(rng: np.random.Generator) -> ByteNetwork:
    """Initialise a random network with a zero output layer, so that it always predicts 0.5."""
    n_inputs = FILTER_BYTES * EMBEDDING_DIM
    weights = (
        rng.normal(0, 0.3, (PADDING_ID + 1, EMBEDDING_DIM)),
        rng.normal(0, 0.3, EMBEDDING_DIM),
        rng.normal(0, n_inputs**-0.5, (N_FILTERS, n_inputs)),
        rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, HIDDEN_DIM)),
        np.zeros(HIDDEN_DIM),
        np.zeros(2 * HIDDEN_DIM),
        np.zeros(1),
    )
    return ByteNetwork(*(values.astype(np.float32) for values in weights))


def train_network(
    texts: Sequence[str], labels: Sequence[int], steps: int, seed: int
) -> ByteNetwork:
    """Train with Adam on class-balanced batches, then correct the output bias for the class prior.

    If either class is missing, training is skipped and the network predicts the smoothed prior.
    """
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    chunks, offsets = split_into_chunks(pa.array(texts, pa.large_string()))
    labels = np.array(labels)
    class_rows = [np.flatnonzero(labels == label) for label in (0, 1)]
    moments = [np.zeros((2, *weights.shape)) for weights in network]
    for step in range(1, steps + 1) if all(map(len, class_rows)) else ():
        batch = np.concatenate(
            [rng.choice(rows, TEXTS_PER_CLASS) for rows in class_rows]
        )
        starts, ends = offsets[batch], offsets[batch + 1]
        counts = np.minimum(
            ends - starts, rng.integers(CHUNKS_PER_TEXT, size=len(batch)) + 1
        )
        sample_idx = rng.integers(np.repeat(starts, counts), np.repeat(ends, counts))
        gradients = network.gradients(
            chunks[sample_idx], counts_to_offsets(counts), labels[batch]
        )
        lr = LEARNING_RATE * min(1, 3 * (1 - step / (steps + 1)))
        for weights, gradient, (mean, mean_sq) in zip(network, gradients, moments):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            weights -= (
                lr
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
            )
    network.output_bias[0] += np.log(
        (len(class_rows[1]) + 1) / (len(class_rows[0]) + 1)
    )
    return network
