"""A maximum-entropy model of the next symbol, with hashed features and a class-factored softmax.

Each symbol is a leaf in a three-level hierarchy: class, subclass and slot. Its probability is the
product of three softmaxes over 16 logits each, rather than one over 4096. The logits are a fixed
prior plus one weight row per feature. A feature is a hash of some preceding symbols and the path
through the hierarchy so far, so each token accesses only a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from riskframe.llm.texts import GOLDEN_RATIO_64, mix64

DEPTH, WIDTH_BITS = 3, 4
WIDTH = 1 << WIDTH_BITS
N_SYMBOLS = WIDTH**DEPTH
TOKENS_PER_BATCH = 4096
LOGIT_RANGE = (-80.0, 80.0)

# Multiplying by these gives the sum and cumulative sum of a softmax's unnormalized probabilities.
SUM_VECTOR = np.ones(WIDTH, np.float32)
CUMSUM_MATRIX = np.tri(WIDTH, dtype=np.float32)


@dataclass(frozen=True)
class Features:
    """Feature templates, given as distances to preceding symbols, and their hash table size.

    The defaults are a bigram, a trigram, and a bigram that skips a symbol.
    """

    templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    table_bits: int = 15

    def zero_weights(self) -> np.ndarray:
        """Return zeroed weight tables, one per depth and template, stacked vertically."""
        return np.zeros(
            (DEPTH * len(self.templates) << self.table_bits, WIDTH), np.float32
        )

    def hashes(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the context hash for each template and token. Each text starts at position 0."""
        hashes = np.zeros((len(self.templates), len(symbols)), np.uint64)
        for row, distances in zip(hashes, self.templates):
            for distance in distances:
                context = np.where(
                    positions < distance, N_SYMBOLS, np.roll(symbols, distance)
                )
                row[:] = mix64(row + GOLDEN_RATIO_64 + context.astype(np.uint64))
        return hashes

    def rows(self, hashes: np.ndarray, depth: int, classes: np.ndarray) -> np.ndarray:
        """Map context hashes and their parent ``classes`` to weight row indices at ``depth``."""
        buckets = (hashes + classes.view(np.uint64) * GOLDEN_RATIO_64) >> (
            64 - self.table_bits
        )
        table_indices = np.arange(len(self.templates)) + depth * len(self.templates)
        return buckets.view(np.int64) + (table_indices << self.table_bits)[:, None]


def compute_log_priors(masses: np.ndarray) -> list[np.ndarray]:
    """Convert symbol masses to conditional log priors: one array per depth, one row per class."""
    masses = masses + np.exp(LOGIT_RANGE[0])
    masses_by_depth = (
        masses.reshape(WIDTH**depth, WIDTH, -1).sum(axis=2) for depth in range(DEPTH)
    )
    return [
        np.log(mass / mass.sum(axis=1)[:, None]).astype(np.float32)
        for mass in masses_by_depth
    ]


@dataclass(frozen=True)
class MaxEnt:
    """A task-local instance of the maximum-entropy model."""

    features: Features
    priors: list[np.ndarray]
    weights: np.ndarray

    def log10_probabilities(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's log10 probability given the preceding symbols in its text."""
        probs = np.ones(len(symbols))
        for batch, _, targets, exp_logits in self.choices(symbols, positions):
            probs[batch] *= exp_logits.take(
                np.arange(0, exp_logits.size, WIDTH) + targets
            )
            probs[batch] /= exp_logits @ SUM_VECTOR
        return np.log10(probs)

    def choices(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the token slice, weight row indices, targets and exp(logits) per batch and depth."""
        hashes = self.features.hashes(symbols, positions)
        for start in range(0, len(symbols), TOKENS_PER_BATCH):
            batch = slice(start, start + TOKENS_PER_BATCH)
            for depth, priors in enumerate(self.priors):
                nodes = symbols[batch] >> WIDTH_BITS * (DEPTH - 1 - depth)
                classes = nodes >> WIDTH_BITS
                targets = nodes & (WIDTH - 1)
                rows = self.features.rows(hashes[:, batch], depth, classes)
                logits = priors.take(classes, axis=0)
                for template_rows in rows:
                    logits += self.weights.take(template_rows, axis=0)
                yield batch, rows, targets, np.exp(
                    logits.clip(*LOGIT_RANGE, out=logits), logits
                )


class Learner:
    """Updates a model's weights in place by stochastic gradient ascent on the log-likelihood.

    The softmax gradient is the target minus the expected outcome. The expectation is estimated with
    one sample from the model, which is unbiased and updates only two weights per feature. Each
    weight's step size decays with its update count, which starts at ``initial_count``.
    """

    def __init__(
        self, model: MaxEnt, rate: float, initial_count: float, seed: list[int]
    ) -> None:
        self._model, self._rate = model, np.float32(rate)
        self._updates = np.full(model.weights.size, initial_count, np.float32)
        self._random = np.random.default_rng(seed)

    def learn(self, symbols: np.ndarray, positions: np.ndarray) -> None:
        """Take one gradient step per batch of tokens."""
        # An unpickled array has a copy of its dtype, which sends add.at down a far slower path.
        weights = self._model.weights.reshape(-1).view(np.float32)
        for _, rows, targets, exp_logits in self._model.choices(symbols, positions):
            samples = self._draw(exp_logits)
            target_indices = (rows * WIDTH + targets).ravel()
            sample_indices = (rows * WIDTH + samples).ravel()
            update_indices = np.concatenate([target_indices, sample_indices])
            np.add.at(self._updates, update_indices, np.float32(1))
            steps = self._rate / self._updates[update_indices]
            steps[len(target_indices) :] *= -1
            np.add.at(weights, update_indices, steps)

    def _draw(self, exp_logits: np.ndarray) -> np.ndarray:
        cumulative = CUMSUM_MATRIX @ exp_logits.T
        thresholds = self._random.random(len(exp_logits), np.float32) * cumulative[-1]
        return (cumulative[:-1] <= thresholds).sum(axis=0, dtype=np.uint8)
