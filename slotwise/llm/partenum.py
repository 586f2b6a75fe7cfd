"""PartEnum signatures of shingle sets (Arasu, Ganti and Kaushik, 2006).

Two sets that meet a Jaccard threshold differ in at most k shingles, where k depends on their sizes.
Sizes are grouped into *bands*. For each band, the shingle hash space is split into more than k / 2
*parts*, and each part into three *cells*. Every pair of cells in a part yields a *signature*: a hash
of the set's shingles in those cells. One differing shingle changes two signatures of its part, and a
second is needed to change the third, so similar sets always share a signature.

Using more parts than strictly required enables prefix filtering: each set can drop its most frequent
signatures, such as those of empty cells and boilerplate. In order of increasing frequency, the first
signature shared by two similar sets is preceded by at most as many as k shingles can change.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slotwise.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    sum_segments,
)
from slotwise.llm.census import (
    FingerprintAggregation,
    make_records,
    sort_and_deduplicate,
    aggregate_fingerprints,
)
from slotwise.llm.words import WordSpans, chunks, to_utf8_bytes

CELLS_PER_PART = 3
PART_COUNT_FACTOR = 1.25
# Cap on the set count per signature. Above it, signatures that cover fewer shingles are treated as more frequent.
COMMON = 128
# A signature stores its shingle count in the high bits and the shingle hash in this many low bits.
HASH_BITS = 48

_SIGNATURE_FIELDS = [
    ("key", "u8"),
    ("owner", "i8"),
    ("band", "u1"),
    ("part", "u4"),
    ("least_agreement", "u4"),
]
_SIGNATURE_DTYPE = np.dtype([("route", "u4"), *_SIGNATURE_FIELDS])
_SHARED_SIGNATURE_DTYPE = np.dtype(
    [("rarity", "u1"), ("cluster", "i8"), *_SIGNATURE_FIELDS]
)


@dataclass(frozen=True)
class ShingleSets:
    """Sorted 64-bit shingle hashes for each text in a batch. Text ``i`` has ``sizes[i]`` distinct shingles."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], width: int) -> ShingleSets:
        """Build shingles of ``width`` lowercased words. A shorter text yields one shingle, or none if it has no words."""
        words = WordSpans.of(texts, lower=True)
        text_starts = words.bounds[:-1] + width * np.arange(len(texts))
        padded = np.zeros(len(words.starts) + width * (len(texts) + 1), np.uint64)
        padded[concat_ranges(text_starts, words.counts)] = words.hashes()
        factors = mix64(np.arange(width)) | np.uint64(1)
        window_hashes = sum(
            padded[offset : offset - width] * factor
            for offset, factor in enumerate(factors)
        )

        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        shingles = mix64(window_hashes[concat_ranges(text_starts, counts)])
        text_ids = lengths_to_segment_ids(counts)
        for text_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1]):
            text_shingles.sort()
        unique_idx, _ = find_runs(text_ids, shingles)
        return cls(
            shingles[unique_idx],
            np.bincount(text_ids[unique_idx], minlength=len(texts)),
        )

    def ids(self) -> np.ndarray:
        """Return a 64-bit fingerprint of each set."""
        return mix64(sum_segments(self.shingles, lengths_to_offsets(self.sizes))).view(
            np.int64
        )


def find_shared_signatures(
    documents: DataFrame, width: int, threshold: Fraction, n_shingles: int
) -> DataFrame:
    """Return ``set_id``, ``signatures`` and ``cluster`` for each distinct set that may be similar to another.

    Any two similar sets share at least one returned signature. Highly similar sets usually get the same
    ``cluster``, which is only a partitioning hint. ``n_shingles`` is the estimated total for the corpus.
    """
    aggregation = FingerprintAggregation(
        _SIGNATURE_DTYPE,
        _SHARED_SIGNATURE_DTYPE,
        extract=partial(_extract_signatures, width, threshold),
        thin=_split_surplus_signatures,
        settle=_filter_shared_signatures,
        conclude=_prune_common_signatures,
        schema="set_id long, signatures array<long>, cluster long",
    )
    return aggregate_fingerprints(
        documents.select(to_utf8_bytes().alias("text")), aggregation, n_shingles
    )


def compute_signatures(sets: ShingleSets, threshold: Fraction) -> np.ndarray:
    """Compute all signatures. Pairs are matched in the smaller set's band, so a set may have signatures in several."""
    numerator = threshold.numerator
    denominator = threshold.denominator

    def get_band(sizes: np.ndarray) -> np.ndarray:
        return np.frexp(sizes)[1].astype(np.int64)

    def max_hamming_distance(
        sizes: np.ndarray, candidate_sizes: np.ndarray
    ) -> np.ndarray:
        return (
            (sizes + candidate_sizes)
            * (denominator - numerator)
            // (denominator + numerator)
        )

    min_band = get_band(-(-sets.sizes * numerator // denominator))
    n_bands = np.where(sets.sizes > 0, get_band(sets.sizes) - min_band + 1, 0)
    set_idx = lengths_to_segment_ids(n_bands)
    band = concat_ranges(min_band, n_bands)
    size = sets.sizes[set_idx]
    band_end = (1 << band) - 1
    n_parts = (
        np.ceil(
            PART_COUNT_FACTOR
            * (max_hamming_distance(band_end, band_end * denominator // numerator) + 1)
            / 2
        ).astype(np.int64)
        + 2
    )
    max_candidate_size = np.where(
        size <= band_end, size * denominator // numerator, band_end
    )
    min_agreement = 2 * n_parts - max_hamming_distance(size, max_candidate_size)

    shingles = sets.shingles[
        concat_ranges(lengths_to_offsets(sets.sizes)[set_idx], size)
    ]
    cell_offsets = lengths_to_offsets(CELLS_PER_PART * n_parts)
    cell_idx = (shingles >> np.uint64(33)).view(np.int64) * np.repeat(
        CELLS_PER_PART * n_parts, size
    ) >> 31
    cell_idx += np.repeat(cell_offsets[:-1], size)
    cell_sizes = np.bincount(cell_idx, minlength=cell_offsets[-1])
    cell_hashes = np.zeros(cell_offsets[-1], np.uint64)
    np.add.at(cell_hashes, cell_idx, shingles)

    def sum_other_cells(values: np.ndarray) -> np.ndarray:
        by_cell = values.reshape(-1, CELLS_PER_PART).T
        return sum(by_cell) - by_cell

    set_band_idx = lengths_to_segment_ids(n_parts)
    part = concat_ranges(0, n_parts)
    salts = (
        mix64(band[set_band_idx] << 32 | part)
        ^ mix64(np.arange(CELLS_PER_PART))[:, None]
    )
    hashes = mix64(sum_other_cells(cell_hashes) + salts) >> np.uint64(64 - HASH_BITS)
    keys = (
        np.minimum(sum_other_cells(cell_sizes), 255).astype(np.uint64)
        << np.uint64(HASH_BITS)
        | hashes
    ).T
    return make_records(
        _SIGNATURE_DTYPE,
        route=keys,
        key=keys,
        owner=sets.ids()[set_idx][set_band_idx, None],
        band=band[set_band_idx, None],
        part=part[:, None],
        least_agreement=min_agreement[set_band_idx, None],
    )


def _extract_signatures(
    width: int, threshold: Fraction, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    for rows in chunks(batch["text"]):
        distinct_texts = list(dict.fromkeys(batch["text"][rows].to_pylist()))
        yield compute_signatures(ShingleSets.of(distinct_texts, width), threshold)


def _to_shared_records(
    signatures: np.ndarray, n_sets: np.ndarray | int, first_set_id: np.ndarray | int
) -> np.ndarray:
    """Add rarity and a candidate cluster: a negative key hash for common signatures, else the first set's masked id."""
    key_cluster = ~(mix64(signatures["key"]) >> np.uint64(1)).view(np.int64)
    cluster = np.where(
        n_sets >= COMMON, key_cluster, first_set_id & np.iinfo(np.int64).max
    )
    fields = {name: signatures[name] for name, _ in _SIGNATURE_FIELDS}
    return make_records(
        _SHARED_SIGNATURE_DTYPE,
        rarity=np.maximum(COMMON - n_sets, 0),
        cluster=cluster,
        **fields,
    )


def _split_surplus_signatures(signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep up to ``COMMON`` records per signature for counting, and emit the rest as already known to be common."""
    signatures = sort_and_deduplicate(signatures, ["key", "owner", "part"])
    is_surplus = concat_ranges(0, find_runs(signatures["key"])[1]) >= COMMON
    return signatures.compress(~is_surplus), _to_shared_records(
        signatures.compress(is_surplus), COMMON, 0
    )


def _filter_shared_signatures(signatures: np.ndarray) -> np.ndarray:
    signatures = sort_and_deduplicate(signatures, ["key", "owner", "part"])
    starts, lengths = find_runs(signatures["key"])
    n_sets = np.repeat(lengths, lengths)
    return _to_shared_records(
        signatures, n_sets, np.repeat(signatures["owner"][starts], lengths)
    ).compress(n_sets > 1)


def _prune_common_signatures(shared: np.ndarray) -> pa.RecordBatch:
    """Drop each set's most frequent signatures while their combined agreement stays below the required minimum.

    A part scores 1 if one or two of its signatures match, and 2 if all three do. A similar set scores at
    least ``least_agreement``, because each differing shingle lowers the score by at most 1.
    """
    shared = sort_and_deduplicate(shared, ["owner", "band", "rarity", "key", "part"])
    starts, lengths = find_runs(shared["owner"], shared["band"])
    part_keys = lengths_to_segment_ids(lengths) << 32 | shared["part"]
    part_order = np.argsort(part_keys, kind="stable")
    scores = np.empty(len(shared), np.int64)
    scores[part_order] = np.isin(
        concat_ranges(1, find_runs(part_keys[part_order])[1]), (1, CELLS_PER_PART)
    )
    prefix_sums = lengths_to_offsets(scores)
    retained = shared.compress(
        prefix_sums[1:] - np.repeat(prefix_sums[starts], lengths)
        >= shared["least_agreement"]
    )

    starts, lengths = find_runs(retained["owner"])
    signatures = to_list_array(retained["key"].astype(np.int64), lengths)
    clusters = np.minimum.reduceat(retained["cluster"], starts)
    return pa.record_batch(
        {
            "set_id": retained["owner"][starts],
            "signatures": signatures,
            "cluster": clusters,
        }
    )
