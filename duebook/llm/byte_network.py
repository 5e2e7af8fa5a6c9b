"""A small convolutional network that classifies windows of bytes.

The network consists of a byte embedding, convolutional filters of several widths, global max
pooling and a softmax output layer (based on Kim, "Convolutional Neural Networks for Sentence
Classification", 2014).
"""

from dataclasses import dataclass
from functools import reduce
from operator import iadd

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)

PADDING = ord(" ")
BATCH_WINDOWS = 128
LEARNING_RATE = 0.02

# All filters are columns of one matrix. The mask zeroes the unused weights of narrower filters.
_FILTER_MASK = (
    np.repeat(np.arange(MAX_FILTER_WIDTH), EMBEDDING_SIZE)[:, None]
    < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
).astype(np.float32)


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN and its weights. The input is a byte matrix with one window per row."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, num_classes: int, rng: np.random.Generator) -> "ByteNetwork":
        def sample_normal(rows: int, columns: int, std: float) -> np.ndarray:
            return rng.normal(0, std, (rows, columns)).astype(np.float32)

        num_inputs, num_filters = _FILTER_MASK.shape
        return cls(
            sample_normal(256, EMBEDDING_SIZE, 0.3),
            sample_normal(num_inputs, num_filters, num_inputs**-0.5) * _FILTER_MASK,
            np.zeros(num_filters, np.float32),
            sample_normal(num_filters, num_classes, num_filters**-0.5),
            np.zeros(num_classes, np.float32),
        )

    @classmethod
    def fit(
        cls, windows: np.ndarray, labels: np.ndarray, steps: int, seed: int
    ) -> "ByteNetwork":
        """Train with Adam to minimize cross-entropy. ``labels`` are zero-based class indices."""
        rng = np.random.default_rng(seed)
        network = cls.random(labels.max() + 1, rng)
        first_moments, second_moments = (
            dict.fromkeys(vars(network), 0.0) for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch = rng.integers(len(windows), size=BATCH_WINDOWS)
            gradients = network.gradients(
                _randomly_truncate(windows[batch], rng), labels[batch]
            )
            learning_rate = LEARNING_RATE * (1 - (step - 1) / steps)
            for name, weights in vars(network).items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradients[name]
                second_moments[name] = (
                    0.99 * second_moments[name] + 0.01 * gradients[name] ** 2
                )
                scale = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
                weights -= learning_rate * first_moments[name] / (1 - 0.9**step) / scale
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window.

        Fusing the embedding with the filters reduces a convolution to one table lookup per byte.
        """
        by_position = np.ascontiguousarray(windows.T, np.intp)
        num_positions = len(by_position) - MAX_FILTER_WIDTH + 1
        fused = self.embedding @ self.filters.reshape(
            MAX_FILTER_WIDTH, EMBEDDING_SIZE, -1
        )
        pooled = []
        for width, tables in zip(
            FILTER_WIDTHS, np.split(fused, len(FILTER_WIDTHS), axis=2)
        ):
            terms = (
                tables[i].take(by_position[i:][:num_positions], axis=0)
                for i in range(width)
            )
            pooled.append(reduce(iadd, terms).max(axis=0))
        return self._softmax(self._features(np.hstack(pooled)))

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, keyed by parameter name."""
        patches = _extract_patches(windows)
        embedded = self.embedding.take(patches, axis=0).reshape(len(patches), -1)
        conv_output = (embedded @ self.filters).reshape(
            -1, len(windows), self.filters.shape[1]
        )
        pooled = conv_output.max(axis=0)
        features = self._features(pooled)

        grad_logits = self._softmax(features)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.output.T) * (features > 0)
        max_mask = (conv_output == pooled).astype(pooled.dtype)
        grad_conv = (max_mask * (grad_pooled / max_mask.sum(axis=0))).reshape(
            len(patches), -1
        )
        grad_embedded = (grad_conv @ self.filters.T).reshape(-1, EMBEDDING_SIZE)
        grad_by_byte = [
            np.bincount(patches.ravel(), column, 256) for column in grad_embedded.T
        ]
        return {
            "embedding": np.stack(grad_by_byte, axis=1),
            "filters": (embedded.T @ grad_conv) * _FILTER_MASK,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.filter_bias, 0)

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _extract_patches(windows: np.ndarray) -> np.ndarray:
    """Return patches of ``MAX_FILTER_WIDTH`` bytes, one row per position in each window."""
    return (
        sliding_window_view(windows.T, MAX_FILTER_WIDTH, axis=0)
        .astype(np.intp)
        .reshape(-1, MAX_FILTER_WIDTH)
    )


def _randomly_truncate(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Truncate and pad about a third of the windows so the network learns to handle short texts."""
    lengths = rng.integers(
        MAX_FILTER_WIDTH, 3 * windows.shape[1], size=(len(windows), 1)
    )
    return np.where(np.arange(windows.shape[1]) < lengths, windows, PADDING)
