"""A small byte-level convolutional classifier (Kim, 2014) with backpropagation, in NumPy.

The network embeds a fixed-length window of bytes, applies convolution filters of several widths,
max-pools each filter over positions, and produces class probabilities with a softmax layer.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from anteroom.llm.arrays import Texts

# Padding symbol for positions before the start or after the end of a text.
PADDING = 256

# Default Adam decay rates and epsilon, which prevents division by zero (Kingma and Ba, 2015).
_DECAYS, _EPSILON = (0.9, 0.999), 1e-8

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions: ``filters`` per kernel width and an input ``window`` size in bytes."""

    widths: tuple[int, ...] = (2, 3, 5)
    filters: int = 24
    embedding: int = 8
    window: int = 128

    def __post_init__(self):
        if (
            min(*self.widths, self.filters, self.embedding) < 1
            or self.window < 2 * self.reach
        ):
            raise ValueError(
                "Sizes must be positive, and a window twice as long as any filter"
            )

    @property
    def reach(self) -> int:
        """The maximum kernel width."""
        return max(self.widths)

    @property
    def stride(self) -> int:
        """The number of filter positions per window. Windows at this stride skip no n-gram."""
        return self.window - self.reach + 1


@dataclass(frozen=True)
class TrainingSchedule:
    """Settings for ``steps`` batches of size ``windows``. ``rate`` decays linearly to zero."""

    steps: int = 800
    windows: int = 64
    rate: float = 0.02
    seed: int = 0


class ByteNetwork:
    """Byte-level CNN classifier. Narrow kernels are zero-padded to the maximum width."""

    def __init__(self, config: NetworkConfig, n_classes: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        widths = np.repeat(config.widths, config.filters)
        self.shape = config
        self._taps = np.arange(config.reach).repeat(config.embedding)[:, None] < widths
        kernels = rng.normal(size=self._taps.shape) * self._taps
        weights = {
            "embedding": rng.normal(size=(PADDING + 1, config.embedding)) / 4,
            "kernels": kernels / np.sqrt(widths * config.embedding),
            "thresholds": np.zeros(len(widths)),
            "output": rng.normal(size=(len(widths), n_classes)) / len(widths),
            "priors": np.zeros(n_classes),
        }
        self.weights: Weights = {
            name: param.astype(np.float32) for name, param in weights.items()
        }

    def cut(self, texts: Texts, text_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Extract a window for each text index and start, padding out-of-bounds positions."""
        text_starts = texts.offsets[text_ids, None]
        text_ends = texts.offsets[text_ids + 1, None]
        positions = text_starts + starts[:, None] + np.arange(self.shape.window)
        in_bounds = (positions >= text_starts) & (positions < text_ends)
        return np.where(
            in_bounds, texts.data.take(positions, mode="clip"), np.int16(PADDING)
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each window."""
        _, feature_maps = self._convolve(windows)
        return self._classify(feature_maps.max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute mean cross-entropy gradients, which flow only through each filter's argmax."""
        patches, feature_maps = self._convolve(windows)
        max_positions = feature_maps.argmax(axis=0)
        rows = np.arange(len(windows))
        features, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)

        grad_pooled = (grad_logits @ self.weights["output"].T) * (features > 0)
        grad_patches = grad_pooled[:, :, None] * self.weights["kernels"].T
        symbols = sliding_window_view(windows, self.shape.reach, axis=1)[
            rows[:, None], max_positions
        ]
        grad_embedding_columns = [
            np.bincount(symbols.ravel(), values, PADDING + 1)
            for values in grad_patches.reshape(-1, self.shape.embedding).T
        ]
        grad_kernels = np.einsum(
            "wft,wf->tf", patches[max_positions, rows[:, None]], grad_pooled
        )
        return {
            "embedding": np.column_stack(grad_embedding_columns),
            "kernels": grad_kernels * self._taps,
            "thresholds": grad_pooled.sum(axis=0),
            "output": features.T @ grad_logits,
            "priors": grad_logits.sum(axis=0),
        }

    def fit(self, texts: Texts, labels: np.ndarray, schedule: TrainingSchedule) -> None:
        """Train on random windows of non-empty texts, using class-balanced sampling.

        About half of the windows are truncated to simulate short texts and end-of-text windows.
        """
        rng = np.random.default_rng(schedule.seed)
        batch_size = schedule.windows
        ids_by_class = np.argsort(labels, kind="stable")
        counts = np.bincount(labels)
        class_starts = np.cumsum(counts) - counts
        lengths = np.diff(texts.offsets)
        moments = {
            name: np.zeros((2, *param.shape)) for name, param in self.weights.items()
        }
        window = self.shape.window
        for step in range(schedule.steps):
            batch_labels = rng.integers(len(counts), size=batch_size)
            text_ids = ids_by_class[
                class_starts[batch_labels] + rng.integers(counts[batch_labels])
            ]
            starts = rng.integers(-1, np.maximum(lengths[text_ids] - window // 2, 0))
            windows = self.cut(texts, text_ids, starts)
            cutoffs = np.where(
                rng.random(batch_size) < 0.5,
                window,
                window ** rng.random(batch_size) + 3,
            )
            windows[np.arange(window) >= cutoffs[:, None]] = PADDING

            learning_rate = schedule.rate * (1 - step / schedule.steps)
            for name, gradient in self.gradients(windows, batch_labels).items():
                self.weights[name] -= learning_rate * _adam_direction(
                    moments[name], gradient, step + 1
                )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and feature maps, both indexed by position and window."""
        embedding_dim = self.shape.embedding
        embedded = (
            self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        sliding_view = sliding_window_view(
            embedded, self.shape.reach * embedding_dim, axis=1
        )
        patches = sliding_view[:, ::embedding_dim].swapaxes(0, 1)
        feature_maps = patches.reshape(-1, patches.shape[2]) @ self.weights["kernels"]
        return patches, feature_maps.reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["thresholds"], 0)
        logits = features @ self.weights["output"] + self.weights["priors"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _adam_direction(moments: np.ndarray, gradient: np.ndarray, step: int) -> np.ndarray:
    """Update the Adam moments in place and return the bias-corrected update direction."""
    for moment, decay, value in zip(moments, _DECAYS, (gradient, gradient**2)):
        moment += (1 - decay) * (value - moment)
    mean, mean_square = (
        moment / (1 - decay**step) for moment, decay in zip(moments, _DECAYS)
    )
    return mean / (np.sqrt(mean_square) + _EPSILON)
