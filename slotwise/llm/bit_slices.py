"""Bit-sliced arithmetic (Rinfret, O'Neil and O'Neil, 2001): each word operation processes one bit of 64 rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def pack_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    ).view("<u8")


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


@dataclass(frozen=True)
class BitSlicedIndex:
    """``slices[attribute, bit]`` is the bitmap of rows where that bit is set in ``value - lowest[attribute]``."""

    slices: np.ndarray
    lowest: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> BitSlicedIndex:
        """Build an index from an integer matrix of shape (rows, attributes)."""
        min_values = values.min(axis=0)
        deltas = (values - min_values).view(np.uint64).T
        n_bits = max(int(deltas.max(initial=0)).bit_length(), 1)
        return cls(
            np.stack(
                [
                    pack_bitmap(deltas & np.uint64(1 << bit) > 0)
                    for bit in range(n_bits)
                ],
                axis=1,
            ),
            min_values,
        )

    def top(
        self, weights: np.ndarray, k: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, list[int]]:
        """Return the top ``k`` rows in the ``eligible`` bitmap and their weighted sums. Ties go to earlier rows."""
        sum_slices, constant = self.weighted_sum(weights)
        selected = np.zeros_like(eligible)
        candidates = eligible
        for bit_slice in sum_slices[::-1]:
            tentative = selected | candidates & bit_slice
            if np.bitwise_count(tentative).sum() > k:
                candidates = candidates & bit_slice
            else:
                selected = tentative
                candidates = candidates & ~bit_slice
        # The remaining candidates are equal in every bit, so they are tied at the top-k cutoff.
        rows = np.append(_bitmap_to_indices(selected), _bitmap_to_indices(candidates))[
            :k
        ]
        sum_bits = sum_slices[:, rows // 64] >> (rows % 64).astype(
            np.uint64
        ) & np.uint64(1)
        packed_sums = np.packbits(sum_bits.T > 0, axis=1, bitorder="little")
        return rows, [
            int.from_bytes(packed_sum.tobytes(), "little") + constant
            for packed_sum in packed_sums
        ]

    def weighted_sum(self, weights: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the rows' weighted sums as bit slices, least significant first, and a constant to add to each sum.

        Each weight is decomposed into signed powers of two, and each term shifts the attribute's slices.
        Negative terms use the bitwise complement, which differs from the negated value by a constant.
        """
        n_attributes, n_bits, n_words = self.slices.shape
        weights = weights[:n_attributes]
        attributes, exponents, is_negative = _to_non_adjacent_form(weights)
        constant = sum(
            weight * min_value
            for weight, min_value in zip(weights.tolist(), self.lowest.tolist())
        )
        constant -= sum(1 << shift for shift in exponents[is_negative].tolist()) * (
            (1 << n_bits) - 1
        )
        complement_masks = np.where(is_negative, ~np.uint64(0), np.uint64(0))[:, None]

        sum_slices = []
        carries = np.empty((0, n_words), np.uint64)
        while len(carries) or len(sum_slices) < exponents.max(initial=0) + n_bits:
            bit_indices = len(sum_slices) - exponents
            terms = np.flatnonzero((bit_indices >= 0) & (bit_indices < n_bits))
            addends = (
                self.slices[attributes[terms], bit_indices[terms]]
                ^ complement_masks[terms]
            )
            sum_slice, carries = _carry_save_add(np.concatenate([carries, addends]))
            sum_slices.append(sum_slice)
        return np.array(sum_slices), constant


def _to_non_adjacent_form(
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert weights to non-adjacent form. Return each term's weight index, exponent and whether it is negative."""
    magnitudes = np.abs(weights).astype(np.uint64)[:, None]
    halves = magnitudes >> np.uint64(1)
    bit_masks = np.uint64(1) << np.arange(64, dtype=np.uint64)
    indices, exponents = ((halves ^ (magnitudes + halves)) & bit_masks).nonzero()
    return (
        indices,
        exponents,
        (halves[indices, 0] & bit_masks[exponents] > 0) != (weights[indices] < 0),
    )


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add the bitmaps of one bit position in place with full adders. Return the sum and the next position's carries."""
    zero = np.zeros((1, bitmaps.shape[1]), np.uint64)
    carries = [zero[:0]]
    while n_adders := len(bitmaps) // 3:
        a = bitmaps[:n_adders]
        b = bitmaps[n_adders : 2 * n_adders]
        c = bitmaps[2 * n_adders : 3 * n_adders]
        partial_sum = a ^ b
        carries.append(a & b | partial_sum & c)
        c ^= partial_sum
        bitmaps = bitmaps[2 * n_adders :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps, axis=0), np.concatenate(carries)
