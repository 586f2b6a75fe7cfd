"""A keyed permutation of the integers in [0, n). It needs no lookup table, so tasks can apply it independently."""

import hashlib
from dataclasses import dataclass

import numpy as np

from slotwise.llm.arrays import mix64

FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network over integers of an even bit width, a domain of fewer than ``4 * n`` values.

    *Cycle-walking* reapplies the network to any result of ``n`` or more, until the result is below ``n``.
    """

    n: int
    key: str

    def apply(self, numbers: np.ndarray) -> np.ndarray:
        return self._walk(numbers, self._step_keys())

    def invert(self, numbers: np.ndarray) -> np.ndarray:
        return self._walk(numbers, self._step_keys()[::-1])

    def _step_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(self.key.encode()).digest(8 * FEISTEL_ROUNDS), "<u8"
        )

    def _walk(self, numbers: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = np.uint64(((self.n - 1).bit_length() + 1) // 2)
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        numbers = np.array(numbers).astype(np.uint64)
        if (numbers >= self.n).any():
            raise ValueError(f"only the numbers from 0 to {self.n - 1} are permuted")
        pending = np.arange(len(numbers))
        while len(pending):
            left = numbers[pending] >> half_bits
            right = numbers[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right ^ round_key) & mask)
            numbers[pending] = right << half_bits | left
            pending = pending[numbers[pending] >= self.n]
        return numbers.astype(np.int64)
