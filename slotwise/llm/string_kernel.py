"""A gap-weighted subsequence kernel (Lodhi et al., 2002) and an SVM trained on its Nystroem approximation."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotwise.llm.arrays import concat_ranges, find_runs

# Lengths in bytes of the subsequences used to compare words, counting the boundary marker at each end.
SUBSEQUENCE_LENGTHS = (3, 4, 5)
# A subsequence may skip up to MAX_SKIPS bytes in total. Each skip multiplies its weight by DECAY.
MAX_SKIPS = 2
DECAY = 0.7
FEATURE_BITS = 22

WORDS_PER_BATCH = 1024
FEATURES_PER_PRODUCT = 2048
FEW_LANDMARKS = 8
MAX_NEWTON_STEPS = 20


def iter_subsequence_hashes(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield word indices, subsequence hashes (one column per word) and row weights per batch of equal-length words."""
    lengths = pc.binary_length(words).to_numpy()
    order = np.argsort(lengths, kind="stable")
    for start, n_words in zip(
        *find_runs(lengths[order], np.arange(len(order)) // WORDS_PER_BATCH)
    ):
        indices = order[start : start + n_words]
        if length := int(lengths[indices[0]]):
            word_bytes = np.frombuffer(
                words.take(indices).buffers()[2], np.uint8, n_words * length
            ).reshape(-1, length)
            padded = np.full((length + 2, n_words), 256, np.uint32)
            padded[1:-1] = word_bytes.T
            yield indices, *_hash_subsequences(padded)


def _hash_subsequences(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash subsequences one symbol at a time. Row i of a gap pattern is the subsequence starting at position i."""
    multiplier = np.uint32(0x9E3779B1)
    patterns = [((symbols + np.uint32(1)) * multiplier, 0)]
    hashes, weights = [], []
    for length in range(2, max(SUBSEQUENCE_LENGTHS) + 1):
        extended = []
        for prefix_hashes, n_skipped in patterns:
            for total_skipped in range(n_skipped, MAX_SKIPS + 1):
                next_symbols = symbols[length - 1 + total_skipped :]
                extended.append(
                    (
                        (prefix_hashes[: len(next_symbols)] + next_symbols)
                        * multiplier,
                        total_skipped,
                    )
                )
        patterns = extended
        if length in SUBSEQUENCE_LENGTHS:
            hashes += [pattern for pattern, _ in patterns]
            weights += [
                np.full(len(pattern), DECAY**n_skipped, np.float32)
                for pattern, n_skipped in patterns
            ]
    return np.concatenate(hashes) >> np.uint32(32 - FEATURE_BITS), np.concatenate(
        weights
    )


@dataclass(frozen=True)
class SpectrumVectors:
    """Words as L2-normalized sparse vectors, sorted by feature. The kernel is their inner product."""

    words: np.ndarray
    features: np.ndarray
    values: np.ndarray
    n_words: int

    @classmethod
    def of(cls, words: pa.Array) -> SpectrumVectors:
        keys = [np.empty(0, np.int64)]
        weights = [np.empty(0, np.float32)]
        for indices, hashes, row_weights in iter_subsequence_hashes(words):
            keys.append((hashes.astype(np.int64) << 32 | indices).ravel())
            weights.append(np.repeat(row_weights, len(indices)))
        unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        word_ids = unique_keys & 0xFFFFFFFF
        values = np.bincount(inverse, np.concatenate(weights))
        return cls(
            word_ids,
            unique_keys >> 32,
            values / np.sqrt(np.bincount(word_ids, values**2))[word_ids],
            len(words),
        )

    def kernel(self, landmarks: SpectrumVectors) -> np.ndarray:
        """Compute the word-by-landmark kernel matrix, using dense products for features shared by many landmarks."""
        starts, ends = (
            np.searchsorted(landmarks.features, self.features, side)
            for side in ("left", "right")
        )
        counts = np.where(ends - starts <= FEW_LANDMARKS, ends - starts, 0)
        matches = concat_ranges(starts, counts)
        flat_indices = (
            np.repeat(self.words, counts) * landmarks.n_words + landmarks.words[matches]
        )
        products = np.repeat(self.values, counts) * landmarks.values[matches]
        kernel = np.zeros((self.n_words, landmarks.n_words))
        np.add.at(kernel.ravel(), flat_indices, products)
        common_features = np.unique(self.features[ends - starts > FEW_LANDMARKS])
        for start in range(0, len(common_features), FEATURES_PER_PRODUCT):
            batch = common_features[start : start + FEATURES_PER_PRODUCT]
            kernel += self._dense(batch) @ landmarks._dense(batch).T
        return kernel

    def _dense(self, features: np.ndarray) -> np.ndarray:
        starts, ends = (
            np.searchsorted(self.features, features, side) for side in ("left", "right")
        )
        entries = concat_ranges(starts, ends - starts)
        matrix = np.zeros((self.n_words, len(features)), np.float32)
        matrix[
            self.words[entries], np.repeat(np.arange(len(features)), ends - starts)
        ] = self.values[entries]
        return matrix


def _iter_spectrum_batches(words: pa.Array) -> Iterator[SpectrumVectors]:
    return (
        SpectrumVectors.of(words.slice(start, WORDS_PER_BATCH))
        for start in range(0, len(words), WORDS_PER_BATCH)
    )


@dataclass(frozen=True)
class KernelMachine:
    """A kernel SVM whose margin for a word w is ``bias + sum(coefficients[j] * kernel(w, landmarks[j]))``.

    The sum is stored in primal form, as ``weights`` over ``features``, so the cost of computing a margin
    is independent of the number of landmarks.
    """

    landmarks: list[str]
    coefficients: np.ndarray
    bias: float
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, words: pa.Array, labels: np.ndarray, costs: np.ndarray, landmarks: pa.Array
    ) -> KernelMachine:
        """Fit the SVM to ``words`` and their +1/-1 ``labels``, using squared hinge loss weighted by ``costs``."""
        basis = SpectrumVectors.of(landmarks)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.kernel(basis))
        above_tolerance = eigenvalues > 1e-4
        whitening = eigenvectors[:, above_tolerance] / np.sqrt(
            eigenvalues[above_tolerance]
        )
        projected = np.concatenate(
            [
                (batch.kernel(basis) @ whitening).astype(np.float32)
                for batch in _iter_spectrum_batches(words)
            ]
        )

        # Fix the bias at -1 so that a word unlike any landmark lies on the margin of the negative (clean) class.
        coefficients = whitening @ _fit_squared_hinge(
            projected, labels, costs, bias=-1.0
        )
        starts, _ = find_runs(basis.features)
        weights = np.add.reduceat(
            basis.values * coefficients[basis.words], starts
        ).astype(np.float32)
        return cls(
            landmarks.to_pylist(),
            coefficients,
            -1.0,
            basis.features[starts].astype(np.int32),
            weights,
        )

    def margins(self, words: pa.Array, floor: float) -> np.ndarray:
        """Return each word's margin, clipped to a minimum of ``floor``, which must be at least the bias."""
        dense_weights = np.zeros(1 << FEATURE_BITS, np.float32)
        dense_weights[self.features] = self.weights
        # A vector's norm is smallest when no subsequence repeats, which gives a cheap upper bound on the margin.
        upper_bounds = np.full(len(words), self.bias)
        for indices, hashes, weights in iter_subsequence_hashes(words):
            upper_bounds[indices] += (
                weights @ dense_weights.take(hashes) / np.linalg.norm(weights)
            )
        candidate_ids = np.flatnonzero(upper_bounds > floor)
        exact_products = [
            np.bincount(
                batch.words, dense_weights[batch.features] * batch.values, batch.n_words
            )
            for batch in _iter_spectrum_batches(words.take(candidate_ids))
        ]
        margins = np.full(len(words), floor)
        margins[candidate_ids] = np.maximum(
            self.bias + np.concatenate([[], *exact_products]), floor
        )
        return margins


def _fit_squared_hinge(
    samples: np.ndarray, labels: np.ndarray, costs: np.ndarray, bias: float
) -> np.ndarray:
    """Run Newton's method in the primal: solve least squares on margin violators until that active set converges."""

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - labels * (samples @ weights + bias), 0) ** 2
        )

    weights, active = np.zeros(samples.shape[1], np.float32), None
    for _ in range(MAX_NEWTON_STEPS):
        prev_active = active
        active = labels * (samples @ weights + bias) <= 1
        if np.array_equal(prev_active, active):
            break
        scales = np.sqrt(costs[active]).astype(np.float32)
        scaled = samples[active] * scales[:, None]
        targets = ((labels[active] - bias) * scales).astype(np.float32)
        step = (
            np.linalg.solve(
                scaled.T @ scaled + np.eye(len(weights)), targets @ scaled
            ).astype(np.float32)
            - weights
        )
        weights = min((weights + step / 2**halvings for halvings in range(4)), key=loss)
    return weights
