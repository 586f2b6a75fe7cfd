"""Task-local exact Jaccard comparison of a tile's own sets (build side) with each other and with its probe sets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from slotwise.llm.arrays import lengths_to_segment_ids, concat_ranges, find_runs
from slotwise.llm.components import find_local_roots

# A set's weight is its shingle count, with a floor of MIN_SET_WEIGHT. This limits a tile to about 1,000 sets.
TILE_WEIGHT = 1 << 19
MIN_SET_WEIGHT = 512
# Shingles shared by more set pairs than this are counted by matrix multiplication, SHINGLES_PER_PRODUCT at a time.
SMALL_PAIR_COUNT = 64
SHINGLES_PER_PRODUCT = 2048
ROWS_PER_BATCH = 10_000

LINKS_SCHEMA = "set_id long, linked_to long, n_links long"


class TileMember(NamedTuple):
    """One input row: a set in its own tile, or replicated to another tile as a probe (``is_visitor``)."""

    cluster: int
    tile: int
    is_visitor: bool
    set_id: int
    n_copies: int
    shingles: bytes


@dataclass(frozen=True)
class _IndexedBlock:
    """Inverted index over a block of sets: ``holders[starts[i]:][:counts[i]]`` is the posting list of ``shingles[i]``."""

    set_ids: np.ndarray
    n_copies: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, members: list[TileMember]) -> _IndexedBlock:
        shingles = np.frombuffer(
            b"".join(member.shingles for member in members), np.uint64
        )
        set_ids, n_copies, sizes = np.array(
            [(row.set_id, row.n_copies, len(row.shingles) // 8) for row in members]
        ).T
        order = np.argsort(shingles, kind="stable")
        starts, counts = find_runs(shingles[order])
        return cls(
            set_ids,
            n_copies,
            sizes,
            shingles[order[starts]],
            starts,
            counts,
            lengths_to_segment_ids(sizes)[order],
        )

    def holders_of(self, shingle_idx: np.ndarray) -> np.ndarray:
        return self.holders[
            concat_ranges(self.starts[shingle_idx], self.counts[shingle_idx])
        ]

    def incidence(self, shingle_idx: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.sizes), len(shingle_idx)), np.float32)
        matrix[
            self.holders_of(shingle_idx),
            lengths_to_segment_ids(self.counts[shingle_idx]),
        ] = 1
        return matrix


def link_tiles(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute :data:`LINKS_SCHEMA` rows from :class:`TileMember` rows sorted by their first three fields.

    Individual links are not emitted. Each linked set is output with one set it is connected to, which is
    enough to rebuild the connected components, and with the number of similar documents found.
    """
    columns = (
        (batch[name].to_pylist() for name in TileMember._fields) for batch in batches
    )
    members = (member for values in columns for member in map(TileMember, *values))
    buffer = []
    for _, tile_members in groupby(
        members, key=lambda member: (member.cluster, member.tile)
    ):
        for rows in _find_tile_links(tile_members, threshold):
            buffer.extend(rows)
            if len(buffer) >= ROWS_PER_BATCH:
                yield _to_record_batch(buffer)
                buffer = []
    yield _to_record_batch(buffer)


def _to_record_batch(rows: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(rows, np.int64).reshape(-1, 3).T),
        names=["set_id", "linked_to", "n_links"],
    )


def _find_tile_links(
    members: Iterable[TileMember], threshold: Fraction
) -> Iterator[np.ndarray]:
    build_block = None
    for is_probe, group in groupby(members, key=lambda member: member.is_visitor):
        if not is_probe:
            build_block = _IndexedBlock.of(list(group))
            if len(build_block.sizes) > 1:
                left, right = np.triu(
                    _compute_match_matrix(build_block, build_block, threshold), 1
                ).nonzero()
                yield _summarize_links(
                    build_block.set_ids, build_block.n_copies, left, right
                )
        elif build_block:
            for probe_block in _iter_blocks(group):
                left, right = _compute_match_matrix(
                    build_block, probe_block, threshold
                ).nonzero()
                set_ids = np.append(build_block.set_ids, probe_block.set_ids)
                n_copies = np.append(build_block.n_copies, probe_block.n_copies)
                yield _summarize_links(
                    set_ids, n_copies, left, len(build_block.sizes) + right
                )


def _iter_blocks(members: Iterable[TileMember]) -> Iterator[_IndexedBlock]:
    buffer, weight = [], 0
    for member in members:
        buffer.append(member)
        weight += max(len(member.shingles) // 8, MIN_SET_WEIGHT)
        if weight >= TILE_WEIGHT:
            yield _IndexedBlock.of(buffer)
            buffer, weight = [], 0
    if buffer:
        yield _IndexedBlock.of(buffer)


def _compute_match_matrix(
    left: _IndexedBlock, right: _IndexedBlock, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix marking the pairs of ``left`` and ``right`` sets that meet the Jaccard threshold."""
    _, left_idx, right_idx = np.intersect1d(
        left.shingles, right.shingles, assume_unique=True, return_indices=True
    )
    is_rare = left.counts[left_idx] * right.counts[right_idx] <= SMALL_PAIR_COUNT
    repeated_right_idx = np.repeat(right_idx[is_rare], left.counts[left_idx[is_rare]])
    left_sets = np.repeat(
        left.holders_of(left_idx[is_rare]), right.counts[repeated_right_idx]
    )
    shape = len(left.sizes), len(right.sizes)
    intersection_sizes = np.bincount(
        left_sets * shape[1] + right.holders_of(repeated_right_idx),
        minlength=np.prod(shape),
    ).reshape(shape)

    left_idx = left_idx[~is_rare]
    right_idx = right_idx[~is_rare]
    for start in range(0, len(left_idx), SHINGLES_PER_PRODUCT):
        chunk = slice(start, start + SHINGLES_PER_PRODUCT)
        intersection_sizes += (
            left.incidence(left_idx[chunk]) @ right.incidence(right_idx[chunk]).T
        ).astype(np.int64)
    union_sizes = left.sizes[:, None] + right.sizes - intersection_sizes
    return (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )


def _summarize_links(
    set_ids: np.ndarray, n_copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    n_links = np.zeros(len(set_ids), np.int64)
    np.add.at(n_links, left, n_copies[right])
    np.add.at(n_links, right, n_copies[left])
    return np.column_stack(
        [set_ids, set_ids[find_local_roots(len(set_ids), left, right)], n_links]
    )[n_links > 0]
