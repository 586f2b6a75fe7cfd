"""Wu-Manber multi-pattern search (1994), applied to words instead of characters."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from slotwise.llm.arrays import lengths_to_offsets, mix64, concat_ranges, sum_segments

# Number of words each cursor scans. All cursors advance in one vectorised step.
WORDS_PER_CURSOR = 256


@dataclass(frozen=True)
class WuManber:
    """Lookup tables for the patterns ``symbols[start:start + length]``, built from their first ``width`` symbols.

    A *block* is two consecutive symbols, or one if the shortest pattern has length 1. For the block that ends
    a text window, ``shifts`` gives how far the window can advance without missing a match. A shift of 0 triggers
    a lookup in that suffix's bucket: ``patterns`` is sorted by ``keys``, which combine the suffix and window hashes.
    """

    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    width: int
    shifts: np.ndarray
    keys: np.ndarray
    patterns: np.ndarray

    @classmethod
    def of(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> WuManber:
        width = min(int(lengths.min()), 255)
        max_shift = max(width - 1, 1)
        # Windows from the same text share blocks, so at this table size most entries keep the maximum shift.
        shifts = np.full(1 << (16 * len(starts)).bit_length(), max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            shifts[
                _hash_blocks(symbols, starts + width - 1 - shift, width, len(shifts))
            ] = shift
        keys = _hash_windows(symbols, starts, width, len(shifts))
        patterns = np.argsort(keys, kind="stable")
        return cls(symbols, starts, lengths, width, shifts, keys[patterns], patterns)

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern index of every match in ``text``, including overlapping matches."""
        positions = self._scan(text) - (self.width - 1)
        keys = _hash_windows(text, positions, self.width, len(self.shifts))
        left, right = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        positions = np.repeat(positions, right - left)
        patterns = self.patterns[concat_ranges(left, right - left)]
        in_bounds = positions + self.lengths[patterns] <= len(text)
        positions = positions[in_bounds]
        patterns = patterns[in_bounds]

        lengths = self.lengths[patterns]
        mismatches = (
            text[concat_ranges(positions, lengths)]
            != self.symbols[concat_ranges(self.starts[patterns], lengths)]
        )
        is_match = sum_segments(mismatches, lengths_to_offsets(lengths)) == 0
        return positions[is_match], patterns[is_match]

    def _scan(self, text: np.ndarray) -> np.ndarray:
        """Return the end positions of candidate windows (those with a shift of 0)."""
        cursors = np.arange(self.width - 1, len(text), WORDS_PER_CURSOR)
        limits = np.minimum(cursors + WORDS_PER_CURSOR, len(text))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _hash_blocks(text, cursors, self.width, len(self.shifts))
            ]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)


def _hash_blocks(
    symbols: np.ndarray, ends: np.ndarray, width: int, table_size: int
) -> np.ndarray:
    """Hash the blocks ending at ``ends`` to shift table indices."""
    hashes = symbols[ends] + (mix64(symbols[ends - 1]) if width > 1 else np.uint64(0))
    return (hashes & np.uint64(table_size - 1)).astype(np.int64)


def _hash_windows(
    symbols: np.ndarray, starts: np.ndarray, width: int, table_size: int
) -> np.ndarray:
    """Build lookup keys from each window's suffix hash and full hash.

    The full hash keeps bucket lookups fast when many patterns share a suffix, as templated questions do.
    """
    window_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        window_hashes = mix64(window_hashes + symbols[starts + offset])
    return _hash_blocks(
        symbols, starts + width - 1, width, table_size
    ) << 32 | window_hashes.astype(np.uint32)
