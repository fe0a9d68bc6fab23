"""A convolutional classifier for byte windows (based on Kim, 2014), with training and inference in NumPy.

The network consists of a byte embedding, convolution filters of several widths, global max pooling and a
softmax output layer. All widths share one matrix multiplication: narrow filters are padded to the maximum
width, with their trailing weights masked to zero.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillstar.llm.ragged import Ragged, concat_ranges

# Padding symbol for texts shorter than one window.
PADDING = 256

# Inference batch size, small enough for the activations to fit in the CPU cache.
_WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class Architecture:
    window: int = 128
    embedding_size: int = 8
    widths: Sequence[int] = (2, 3, 5)
    filters_per_width: int = 16


@dataclass(frozen=True)
class TrainingSchedule:
    """Training settings for Adam with linear learning rate decay to zero."""

    steps: int = 400
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 0


def split_into_windows(
    texts: Ragged, window: int, overlap: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return windows covering every byte of every text, along with the text index of each window.

    The last window is aligned to the end of its text, so only texts shorter than one window are padded.
    """
    stride, lengths = window - overlap, texts.lengths
    counts = np.maximum(-(-(lengths - overlap) // stride), 1)
    text_idx = np.repeat(np.arange(len(texts)), counts)
    starts = np.minimum(
        stride * concat_ranges(np.zeros_like(counts), counts),
        np.maximum(lengths - window, 0)[text_idx],
    )
    padded_bytes = np.append(texts.values, np.zeros(window, np.uint8))
    windows = sliding_window_view(padded_bytes, window)[
        texts.offsets[text_idx] + starts
    ].astype(np.int16)
    short_idx = np.flatnonzero(lengths[text_idx] < window)
    windows[short_idx] = np.where(
        np.arange(window) < lengths[text_idx[short_idx], None],
        windows[short_idx],
        PADDING,
    )
    return windows, text_idx


class ByteCNN:
    def __init__(
        self, n_classes: int, architecture: Architecture = Architecture(), seed: int = 0
    ):
        self.architecture = architecture
        self.reach = max(architecture.widths)
        rng = np.random.default_rng(seed)
        embedding_size = architecture.embedding_size
        fan_in = (
            np.repeat(architecture.widths, architecture.filters_per_width)
            * embedding_size
        )
        self._used_taps = (
            np.arange(self.reach * embedding_size)[:, None] < fan_in
        ).astype(np.float32)
        weights = {
            "embedding": rng.normal(size=(PADDING + 1, embedding_size)),
            "filters": rng.normal(size=self._used_taps.shape)
            * self._used_taps
            / np.sqrt(fan_in),
            "filter_bias": np.zeros(len(fan_in)),
            "output": rng.normal(size=(len(fan_in), n_classes)) * 0.01,
            "output_bias": np.zeros(n_classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.empty((len(windows), self._used_taps.shape[1]), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            self._convolve(windows[batch])[1].max(axis=0, out=pooled[batch])
        return self._classify(pooled)[1]

    def fit(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        schedule: TrainingSchedule = TrainingSchedule(),
    ) -> "ByteCNN":
        """Train with class-balanced sampling, randomly truncating some windows for data augmentation."""
        rng = np.random.default_rng(schedule.seed)
        window_size = windows.shape[1]
        sample_weights = 1 / np.bincount(labels)[labels]
        batches = rng.choice(
            len(labels),
            (schedule.steps, schedule.batch_size),
            p=sample_weights / sample_weights.sum(),
        )
        first_moments = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        for step, batch in enumerate(batches, start=1):
            cutoffs = rng.integers(window_size // 16, 3 * window_size, (len(batch), 1))
            gradients = self.gradients(
                np.where(np.arange(window_size) < cutoffs, windows[batch], PADDING),
                labels[batch],
            )
            bias_correction = (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            step_size = (
                schedule.learning_rate
                * (1 - (step - 1) / schedule.steps)
                * bias_correction
            )
            for name, gradient in gradients.items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )
        return self

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy. Max pooling backpropagates only to each filter's argmax."""
        patches, activations = self._convolve(windows)
        max_positions = activations.argmax(axis=0)
        window_idx = np.arange(len(windows))[:, None]
        features, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[window_idx[:, 0], labels] -= 1
        grad_logits /= len(windows)
        grad_features = grad_logits @ self.weights["output"].T * (features > 0)

        grad_embedding = np.zeros_like(self.weights["embedding"])
        symbols = sliding_window_view(windows, self.reach, axis=1)[
            window_idx, max_positions
        ]
        grad_patches = grad_features[:, :, None] * self.weights["filters"].T
        for dimension, values in enumerate(grad_patches.reshape(symbols.size, -1).T):
            grad_embedding[:, dimension] = np.bincount(
                symbols.ravel(), values, len(grad_embedding)
            )
        return {
            "embedding": grad_embedding,
            "filters": np.einsum(
                "wft,wf->tf", patches[max_positions, window_idx], grad_features
            )
            * self._used_taps,
            "filter_bias": grad_features.sum(axis=0),
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and filter activations, both indexed by (position, window)."""
        symbols = sliding_window_view(
            np.ascontiguousarray(windows.T, np.intp), self.reach, axis=0
        )
        patches = (
            self.weights["embedding"]
            .take(symbols, axis=0)
            .reshape(len(symbols), len(windows), -1)
        )
        activations = patches.reshape(-1, patches.shape[2]) @ self.weights["filters"]
        return patches, activations.reshape(len(symbols), len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = features @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
