"""A small text CNN over hashed words (based on Kim, 2014), implemented in NumPy.

Each word embedding is the sum of two rows of a shared table, indexed by the word hash and the stem
hash, so unseen inflections share weights with known forms. Convolution filters of several widths
run over the whole text, followed by global max pooling and a logistic output layer.
"""

import io
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from tillwatch.llm.batches import HASH_MULTIPLIER, hash_words

_BREAKS_TO_SPACES = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)
_STEM_MASK = np.uint64(2**48 - 1)
_WORDS_PER_BATCH = 32_768
_EVIDENCE_SIGMAS = 4
_NEGLIGIBLE_ERROR = 1e-3


@dataclass(frozen=True)
class Architecture:
    """Network shape. ``dimensions`` is both the embedding size and the filter count per width."""

    hash_bits: int = 19
    dimensions: int = 16
    widths: tuple[int, ...] = (1, 2, 3)

    def encode(self, text: str | None) -> np.ndarray:
        """Return a (word hash, stem hash) pair per word. The stem is the first six bytes."""
        words = (text or "").casefold().encode().translate(_BREAKS_TO_SPACES).split()
        stem_hashes = (np.array(words, "S8").view("<u8") & _STEM_MASK) * HASH_MULTIPLIER
        hashes = np.stack([hash_words(words), stem_hashes], axis=1)
        return (hashes >> np.uint64(64 - self.hash_bits)).astype(np.int32)


@dataclass(frozen=True)
class TrainingConfig:
    epochs: int = 3
    embedding_rate: float = 0.1
    filter_rate: float = 0.01
    seed: int = 0


@dataclass
class TextCnn:
    """Binary text classifier. ``table_rows`` maps each hash to a row of ``embeddings``.

    For each filter width, ``kernels`` holds a (width, dimension, filter) array, and ``biases`` and
    ``output`` each hold one row.
    """

    architecture: Architecture
    table_rows: np.ndarray
    embeddings: np.ndarray
    kernels: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    intercept: float

    @classmethod
    def from_bytes(cls, data: bytes, architecture: Architecture) -> "TextCnn":
        rows, embeddings, biases, output, intercept, *kernels = np.load(
            io.BytesIO(data)
        ).values()
        return cls(
            architecture, rows, embeddings, kernels, biases, output, float(intercept)
        )

    def to_bytes(self) -> bytes:
        weights = (
            self.table_rows,
            self.embeddings,
            self.biases,
            self.output,
            self.intercept,
        )
        np.savez_compressed(buffer := io.BytesIO(), *weights, *self.kernels)
        return buffer.getvalue()

    def pruned(self) -> "TextCnn":
        """Return an equivalent network for inference, with all-zero embeddings sharing one row."""
        is_nonzero = self.embeddings.any(axis=1)
        embeddings = np.pad(self.embeddings[is_nonzero], ((1, 0), (0, 0)))
        row_mapping = np.cumsum(is_nonzero, dtype=np.int32) * is_nonzero
        return replace(
            self, table_rows=row_mapping[self.table_rows], embeddings=embeddings
        )

    def probability(self, words: np.ndarray) -> float:
        """Return the positive-class probability for an encoded text of any length."""
        return self._combine(self._pool(self.table_rows.take(words))[0])

    def learn(self, words: np.ndarray, label: bool, config: TrainingConfig) -> None:
        """Run one gradient descent step on the logistic loss of a single text."""
        words = self.table_rows.take(words)
        pooled, positions = self._pool(words)
        error = self._combine(pooled) - label
        if abs(error) < _NEGLIGIBLE_ERROR:
            return
        grads = error * self.output * (pooled > 0)
        embedding_updates = []
        for layer, unit in zip(*np.nonzero(grads)):
            window = words[positions[layer, unit] :][: len(self.kernels[layer])]
            kernel = self.kernels[layer][: len(window), :, unit]
            grad = grads[layer, unit]
            embedding_updates.append(
                (window, config.embedding_rate * grad * kernel[:, None])
            )
            kernel -= config.filter_rate * grad * self._embed(window)
        for window, update in embedding_updates:
            np.subtract.at(self.embeddings, window, update)
        self.biases -= config.filter_rate * grads
        self.output -= config.filter_rate * error * pooled
        self.intercept -= config.filter_rate * error

    def _combine(self, pooled: np.ndarray) -> float:
        return float(
            np.exp(-np.logaddexp(0, -np.vdot(pooled, self.output) - self.intercept))
        )

    def _embed(self, words: np.ndarray) -> np.ndarray:
        return self.embeddings.take(words[:, 0], axis=0) + self.embeddings.take(
            words[:, 1], axis=0
        )

    def _pool(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max ReLU activation and its position, zero-padding on the right."""
        pooled = np.zeros_like(self.biases)
        positions = np.zeros(self.biases.shape, np.int64)
        overlap = max(self.architecture.widths) - 1
        for start in range(0, len(words), _WORDS_PER_BATCH):
            vectors = self._embed(words[start : start + _WORDS_PER_BATCH + overlap])
            for layer, kernel in enumerate(self.kernels):
                feature_map = vectors @ kernel[0]
                for shift in range(1, len(kernel)):
                    feature_map[:-shift] += vectors[shift:] @ kernel[shift]
                max_idx = feature_map[:_WORDS_PER_BATCH].argmax(axis=0)
                peak = feature_map[max_idx].diagonal() + self.biases[layer]
                positions[layer] = np.where(
                    peak > pooled[layer], start + max_idx, positions[layer]
                )
                pooled[layer] = np.maximum(peak, pooled[layer])
        return pooled, positions


def train_cnn(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    architecture: Architecture = Architecture(),
    config: TrainingConfig = TrainingConfig(),
) -> TextCnn:
    """Fit on encoded texts and boolean labels. If a class is missing, predict only the prior."""
    rng = np.random.default_rng(config.seed)
    network = _initialize_network(texts, labels, architecture, rng)
    if labels.all() or not labels.any():
        network.output[:] = 0
        return network
    for _ in range(config.epochs):
        for idx in rng.permutation(len(texts)):
            network.learn(texts[idx], labels[idx], config)
    return network


def _initialize_network(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    architecture: Architecture,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialize a network whose narrowest filters each read the log-odds of a subset of words.

    Max pooling propagates the gradient to a single position in a text. With random initialization,
    that position would rarely hold one of the few predictive words among hundreds.
    """
    dim = architecture.dimensions
    rows = np.arange(2**architecture.hash_bits)
    embeddings = np.zeros((len(rows), dim), np.float32)
    embeddings[rows, rows % dim] = _compute_log_odds_bounds(texts, labels, len(rows))
    kernels = [
        rng.normal(0, 0.05, (n, dim, dim)).astype("f4") for n in architecture.widths
    ]
    output = rng.normal(0, 0.05, (len(kernels), dim))
    kernels[0][0], output[0] = np.eye(dim), 1
    prior_odds = (labels.sum() + 0.1) / ((~labels).sum() + 0.9)
    biases = np.zeros_like(output)
    return TextCnn(
        architecture, rows, embeddings, kernels, biases, output, np.log(prior_odds)
    )


def _compute_log_odds_bounds(
    texts: Sequence[np.ndarray], labels: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return the Wilson lower bound on each embedding row's log-odds relative to the prior."""
    counts = np.zeros((2, n_rows))
    for words, label in zip(texts, labels):
        counts[int(label), words.ravel()] += 1
    (negative, positive), total, z = (
        counts,
        np.maximum(counts.sum(axis=0), 1),
        _EVIDENCE_SIGMAS,
    )
    margin = z * np.sqrt(positive * negative / total + z**2 / 4)
    lower_bound = (positive + z**2 / 2 - margin) / (total + z**2)
    prior_odds = (positive.sum() + 1) / (negative.sum() + 1)
    return np.log(np.maximum(lower_bound / (1 - lower_bound) / prior_odds, 1)) * (
        positive > 1
    )
