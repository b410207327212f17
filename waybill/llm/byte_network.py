"""A small byte-level convolutional network for binary classification of full texts.

Each text is split into overlapping chunks. Every chunk goes through a byte embedding, a convolution, max pooling and
a hidden layer. The resulting features are mean- and max-pooled across all chunks of the text, and the output layer
maps them to a single probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits, punctuation, whitespace

import numpy as np

from waybill.llm.arrays import expand_group_indices
from waybill.llm.fitting import Weights, minimize_adam, sigmoid

CHUNK_BYTES, FILTER_BYTES = 192, 4
_EMBEDDING, _FILTERS, _FEATURES = 12, 32, 16

# Chunks overlap so that every filter window fits inside some chunk. Only texts shorter than a chunk are padded.
_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
_PADDING_TOKEN = 256

# Bytes in the same class are initialized with similar embeddings, so a few examples generalize to the whole class.
_BYTE_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    whitespace,
    punctuation,
    ".,",
)

_CHUNK_BATCH_SIZE = 16
_BATCH_TEXTS, _CHUNKS_PER_STEP = 32, 4
_RATE, _DECAY = 0.01, 1e-3


def chunks_of(text: bytes) -> np.ndarray:
    """Split a text into overlapping chunks of byte values, one per row, aligning the last with the end of the text."""
    values = np.frombuffer(text, np.uint8).astype(np.int16)
    if len(values) < CHUNK_BYTES:
        values = np.append(
            values, np.full(CHUNK_BYTES - len(values), _PADDING_TOKEN, np.int16)
        )
    last_start = len(values) - CHUNK_BYTES
    windows = np.ndarray(
        (last_start + 1, CHUNK_BYTES), values.dtype, values, strides=values.strides * 2
    )
    return windows[[*range(0, last_start, _STRIDE), last_start]]


def init_network(prior_logit: float = 0.0, seed: int = 0) -> Weights:
    """Initialize a network that predicts the prior probability for every text."""
    rng = np.random.default_rng(seed)
    class_ids = np.zeros(_PADDING_TOKEN + 1, int)
    for class_id, chars in enumerate(_BYTE_CLASSES):
        class_ids[list(chars.encode())] = class_id
    class_ids[_PADDING_TOKEN] = len(_BYTE_CLASSES)
    class_embeddings = rng.normal(size=(len(_BYTE_CLASSES) + 1, _EMBEDDING))
    return {
        "embedding": class_embeddings[class_ids]
        + rng.normal(0, 0.3, (len(class_ids), _EMBEDDING)),
        "filters": rng.normal(
            0, (FILTER_BYTES * _EMBEDDING) ** -0.5, (FILTER_BYTES, _EMBEDDING, _FILTERS)
        ),
        "hidden": rng.normal(0, 0.5 * _FILTERS**-0.5, (_FILTERS, _FEATURES)),
        "hidden_bias": np.zeros(_FEATURES),
        "output": np.zeros(2 * _FEATURES),
        "output_bias": np.array([prior_logit]),
    }


def predict_proba(network: Weights, texts: Sequence[bytes]) -> np.ndarray:
    """Return the probability of label 1 for each text."""
    chunked_texts = [chunks_of(text) for text in texts]
    chunks = np.concatenate(chunked_texts)
    lookup = _build_conv_lookup(network)
    batch_starts = range(0, len(chunks), _CHUNK_BATCH_SIZE)
    maxima = np.concatenate(
        [
            _convolve(lookup, chunks[i : i + _CHUNK_BATCH_SIZE]).max(axis=0)
            for i in batch_starts
        ]
    )
    return _pool_and_predict(
        network, maxima, np.array([len(text_chunks) for text_chunks in chunked_texts])
    )[-1]


def train(
    network: Weights,
    texts: Sequence[bytes],
    labels: np.ndarray,
    steps: int,
    seed: int = 0,
) -> Weights:
    """Train the network on class-balanced mini-batches, sampling a few chunks at random offsets from each text."""
    rng = np.random.default_rng(seed)
    sampling_probs = (labels / labels.sum() + (1 - labels) / (1 - labels).sum()) / 2

    def sample_chunks(text: bytes) -> np.ndarray:
        num_chunks = min(
            rng.integers(1, _CHUNKS_PER_STEP + 1), len(text) // _STRIDE + 1
        )
        starts = rng.integers(0, max(len(text) - CHUNK_BYTES, 0) + 1, num_chunks)
        return np.concatenate(
            [chunks_of(text[start : start + CHUNK_BYTES]) for start in starts]
        )

    def compute_batch_gradients(weights: Weights) -> Weights:
        batch = rng.choice(len(texts), _BATCH_TEXTS, p=sampling_probs)
        gradients = compute_gradients(
            weights, [sample_chunks(texts[i]) for i in batch], labels[batch]
        )
        return {name: gradients[name] + _DECAY * weights[name] for name in weights}

    return minimize_adam(network, compute_batch_gradients, steps, _RATE)


def compute_gradients(
    network: Weights, chunked_texts: Sequence[np.ndarray], labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over a batch of chunked texts."""
    chunks = np.concatenate(chunked_texts)
    counts = np.array([len(text_chunks) for text_chunks in chunked_texts])
    activations = _convolve(_build_conv_lookup(network), chunks)
    max_positions = activations.argmax(axis=0)
    maxima = np.take_along_axis(activations, max_positions[None], axis=0)[0]
    features, pooled, probs = _pool_and_predict(network, maxima, counts)

    text_idx, _ = expand_group_indices(counts)
    grad_logits = (probs - labels) / len(labels)
    is_max = features == pooled[text_idx, _FEATURES:]
    max_share = (
        is_max
        / np.add.reduceat(is_max, np.cumsum(counts) - counts, dtype=int)[text_idx]
    )
    w_mean, w_max = np.split(network["output"], 2)
    grad_hidden = (
        grad_logits[text_idx, None]
        * (w_mean / counts[text_idx, None] + w_max * max_share)
        * (1 - features**2)
    )

    # Max pooling backpropagates a filter's gradient only to the bytes in its argmax window.
    grad_lookup = np.zeros((FILTER_BYTES, _PADDING_TOKEN + 1, _FILTERS))
    for offset in range(FILTER_BYTES):
        byte_values = np.take_along_axis(chunks, max_positions + offset, axis=1)
        np.add.at(
            grad_lookup[offset],
            (byte_values, np.arange(_FILTERS)),
            grad_hidden @ network["hidden"].T,
        )
    return {
        "embedding": np.einsum("obf,oef->be", grad_lookup, network["filters"]),
        "filters": network["embedding"].T @ grad_lookup,
        "hidden": maxima.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": pooled.T @ grad_logits,
        "output_bias": grad_logits.sum(keepdims=True),
    }


def _build_conv_lookup(network: Weights) -> np.ndarray:
    """Precompute each byte's contribution to each filter at each offset, reducing convolution to table lookups."""
    return (network["embedding"] @ network["filters"]).astype(np.float32)


def _convolve(lookup: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Return the convolution activations with shape (position, chunk, filter)."""
    bytes_by_position = chunks.T.astype(np.intp, order="C")
    activations = lookup[0].take(bytes_by_position[:_STRIDE], axis=0)
    for offset in range(1, FILTER_BYTES):
        activations += lookup[offset].take(
            bytes_by_position[offset : offset + _STRIDE], axis=0
        )
    return activations


def _pool_and_predict(
    network: Weights, maxima: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute chunk features, pooled text features and text probabilities from the max-pooled activations."""
    features = np.tanh(maxima @ network["hidden"] + network["hidden_bias"])
    starts = np.cumsum(counts) - counts
    pooled = np.hstack(
        [
            np.add.reduceat(features, starts) / counts[:, None],
            np.maximum.reduceat(features, starts),
        ]
    )
    return (
        features,
        pooled,
        sigmoid(pooled @ network["output"] + network["output_bias"]),
    )
