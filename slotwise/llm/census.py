"""Fingerprint aggregation over a corpus with roughly one fingerprint per word.

Shuffling one row per fingerprint would cost more than shuffling the text itself. Tasks therefore store
fingerprints as NumPy records and emit one compressed block per bucket. Spark shuffles the blocks
twice: first by fingerprint, to co-locate duplicates, and then by document, to group the findings.

The bucket count is chosen so that each bucket fits in memory. Records are pruned before the first
shuffle, like a partial aggregation, which limits skew: even a fingerprint shared by a third of the
corpus contributes only a few records per task.

A very large corpus has so many buckets that a task would emit only one or two records for each. Its
blocks are first shuffled to *groups* of adjacent buckets, where blocks from many tasks are repacked.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.arrays import mix64, release_freed_memory, find_runs
from slotwise.session import get_parallelism

RECORDS_AT_ONCE = 1_000_000
RECORDS_PER_BUCKET = 1_500_000
RECORDS_PER_MOVE = 32_768
# Above this many buckets (about 150 GB of text), blocks are too small for a direct shuffle to be efficient.
MOST_DIRECT_BUCKETS = 16_384

_PACKED_SCHEMA = "bucket int, is_finding boolean, n_records long, records binary"

Batches = Iterator[pa.RecordBatch]


def make_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from one array or scalar per field."""
    records = np.empty(np.broadcast(*fields.values()).shape, dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records.ravel()


def sort_and_deduplicate(records: np.ndarray, fields: Sequence[str]) -> np.ndarray:
    """Sort records by ``fields`` and keep one per distinct combination of values."""
    sorted_records = records.take(
        pc.sort_indices(
            pa.table({name: records[name] for name in fields}),
            _ascending_sort_keys(fields),
        )
    )
    return sorted_records.take(find_runs(*(sorted_records[name] for name in fields))[0])


def _ascending_sort_keys(fields: Sequence[str]) -> list[tuple[str, str]]:
    return [(name, "ascending") for name in fields]


@dataclass(frozen=True)
class FingerprintAggregation:
    """The record types and callbacks that define a fingerprint aggregation.

    ``extract`` converts a batch of rows into arrays of ``fingerprint`` records. Each record has a ``key``
    and a ``route``, a partitioning hash that must be equal for records with the same key.

    ``thin`` is the partial aggregation. It receives a subset of the records with duplicate keys and returns
    those still needed to evaluate other records with the same key, plus ``finding`` records for the rest.
    ``settle`` receives all remaining records with duplicate keys and returns their findings.

    Each finding has an ``owner``. ``conclude`` converts all findings for a set of owners into rows of ``schema``.
    """

    fingerprint: np.dtype
    finding: np.dtype
    extract: Callable[[pa.RecordBatch], Iterable[np.ndarray]]
    thin: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    settle: Callable[[np.ndarray], np.ndarray]
    conclude: Callable[[np.ndarray], pa.RecordBatch]
    schema: str


@dataclass(frozen=True)
class _RecordPacker:
    """Packs records into one block per bucket group, where each group covers ``span`` of the ``n_buckets``."""

    n_buckets: int
    span: int = 1

    def fingerprints(self, records: np.ndarray) -> Batches:
        return _pack_records(records, records["route"] // self.span, is_finding=False)

    def findings(self, records: np.ndarray) -> Batches:
        return _pack_records(
            records,
            mix64(records["owner"]) % self.n_buckets // self.span,
            is_finding=True,
        )


def aggregate_fingerprints(
    rows: DataFrame, aggregation: FingerprintAggregation, n_records: int
) -> DataFrame:
    """Run ``aggregation`` over ``rows``. ``n_records`` is the estimated number of fingerprints."""
    n_tasks = get_parallelism(rows.sparkSession)
    n_buckets = max(n_tasks, math.ceil(n_records / RECORDS_PER_BUCKET))
    packer = _RecordPacker(
        n_buckets, 1 if n_buckets <= MOST_DIRECT_BUCKETS else math.isqrt(n_buckets) + 1
    )

    def shuffle_by_bucket(blocks: DataFrame, *, of_findings: bool) -> DataFrame:
        if packer.span > 1:
            # Spread each bucket group over several tasks. Salt by source partition so retries route records identically.
            salt = F.spark_partition_id() % math.ceil(n_tasks / packer.span)
            bucket_groups = blocks.repartition(
                n_tasks, "bucket", salt
            ).sortWithinPartitions("bucket", "is_finding")
            blocks = bucket_groups.mapInArrow(
                partial(_forward, aggregation, _RecordPacker(n_buckets), of_findings),
                _PACKED_SCHEMA,
            )
        return blocks.repartitionById(n_tasks, "bucket").sortWithinPartitions("bucket")

    fingerprints = rows.mapInArrow(
        partial(_extract_fingerprints, aggregation, packer), _PACKED_SCHEMA
    )
    findings = shuffle_by_bucket(fingerprints, of_findings=False).mapInArrow(
        partial(_count_fingerprints, aggregation, packer), _PACKED_SCHEMA
    )
    return shuffle_by_bucket(findings, of_findings=True).mapInArrow(
        partial(_finalize_results, aggregation), aggregation.schema
    )


def _extract_fingerprints(
    aggregation: FingerprintAggregation, packer: _RecordPacker, batches: Batches
) -> Batches:
    extracted = (records for batch in batches for records in aggregation.extract(batch))

    def prune_and_pack(records: np.ndarray) -> Batches:
        records["route"] %= packer.n_buckets
        retained, findings = _prune_records(aggregation, records)
        yield from packer.fingerprints(retained)
        yield from packer.findings(findings)

    # Use map because loop variables would keep the previous chunk in memory while the next one is buffered.
    return chain.from_iterable(
        map(prune_and_pack, _gathered(extracted, RECORDS_AT_ONCE))
    )


def _forward(
    aggregation: FingerprintAggregation,
    packer: _RecordPacker,
    of_findings: bool,
    batches: Batches,
) -> Batches:
    """Repack each bucket group's findings or fingerprints in bounded chunks, passing the other type through."""
    dtype, pack = (
        (aggregation.finding, packer.findings)
        if of_findings
        else (aggregation.fingerprint, packer.fingerprints)
    )
    for (_, is_finding), group_batches in _group_sorted_batches(
        batches, "bucket", "is_finding"
    ):
        if is_finding != of_findings:
            yield from group_batches
            continue
        unpacked = (
            records
            for blocks in group_batches
            for records in _unpack_records(blocks, dtype)
        )
        for records in _gathered(unpacked, RECORDS_AT_ONCE):
            yield from pack(records)


def _count_fingerprints(
    aggregation: FingerprintAggregation, packer: _RecordPacker, batches: Batches
) -> Batches:
    def aggregate_bucket(bucket_batches: Batches) -> Batches:
        buffer = bytearray()
        remaining_capacity = 2 * RECORDS_PER_BUCKET
        for blocks in bucket_batches:
            yield blocks.filter(blocks["is_finding"])
            for records in _unpack_records(
                blocks.filter(pc.invert(blocks["is_finding"])), aggregation.fingerprint
            ):
                buffer += _as_bytes(records)
                remaining_capacity -= len(records)
                if remaining_capacity < 0:
                    retained, findings = _prune_records(
                        aggregation, np.frombuffer(buffer, aggregation.fingerprint)
                    )
                    buffer = bytearray(_as_bytes(retained))
                    remaining_capacity = RECORDS_AT_ONCE
                    del retained
                    yield from packer.findings(findings)
        records = np.frombuffer(buffer, aggregation.fingerprint)
        yield from packer.findings(
            aggregation.settle(records.compress(_is_duplicate(records["key"])))
        )

    for _, bucket_batches in _group_sorted_batches(batches, "bucket"):
        yield from aggregate_bucket(bucket_batches)
        release_freed_memory()


def _finalize_results(aggregation: FingerprintAggregation, batches: Batches) -> Batches:
    for _, bucket_batches in _group_sorted_batches(batches, "bucket"):
        unpacked = (
            findings
            for blocks in bucket_batches
            for findings in _unpack_records(blocks, aggregation.finding)
        )
        chunks = _gathered(unpacked, RECORDS_PER_BUCKET)
        findings = next(chunks)
        for chunk in chunks:
            # Duplicate documents produce the same findings in multiple tasks.
            findings = sort_and_deduplicate(
                np.concatenate([findings, chunk]), aggregation.finding.names
            )
        yield aggregation.conclude(findings)


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    return pc.is_in(pa.array(keys), pa.array(duplicate_keys)).to_numpy(
        zero_copy_only=False
    )


def _prune_records(
    aggregation: FingerprintAggregation, records: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compact ``records`` in place, returning the records still needed and the findings for the pruned ones."""
    has_duplicate_key = _is_duplicate(records["key"])
    retained_duplicates, findings = aggregation.thin(
        records.compress(has_duplicate_key)
    )
    chunks = (
        slice(start, start + RECORDS_PER_MOVE)
        for start in range(0, len(records), RECORDS_PER_MOVE)
    )
    n_retained = 0
    for retained in chain(
        (records[chunk].compress(~has_duplicate_key[chunk]) for chunk in chunks),
        [retained_duplicates],
    ):
        _as_bytes(records[n_retained : n_retained + len(retained)])[:] = _as_bytes(
            retained
        )
        n_retained += len(retained)
    return records[:n_retained], findings


def _as_bytes(records: np.ndarray) -> memoryview:
    return records.view(np.uint8).data


def _gathered(arrays: Iterable[np.ndarray], n_records: int) -> Iterator[np.ndarray]:
    """Yield chunks of about ``n_records``. Each is built in one buffer, as concatenating would double memory use."""
    buffer = bytearray()
    for array in arrays:
        buffer += _as_bytes(array)
        if len(buffer) >= n_records * array.itemsize:
            yield np.frombuffer(buffer, array.dtype)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, array.dtype)


def _group_sorted_batches(
    batches: Batches, *keys: str
) -> Iterator[tuple[tuple, Batches]]:
    """Group batch slices by ``keys``. The batches must already be sorted by those keys."""
    batch_slices = (
        batch.slice(*run)
        for batch in batches
        for run in zip(
            *find_runs(*(batch[key].to_numpy(zero_copy_only=False) for key in keys))
        )
    )
    return groupby(
        batch_slices,
        key=lambda batch_slice: tuple(batch_slice[key][0].as_py() for key in keys),
    )


def _pack_records(
    records: np.ndarray, buckets: np.ndarray, *, is_finding: bool
) -> Batches:
    """Serialise records into one row per bucket. Blocks use a columnar layout for better compression."""
    if not len(records):
        return
    release_freed_memory()
    order = np.argsort(buckets.astype(np.min_scalar_type(buckets.max())), kind="stable")
    starts, lengths = find_runs(buckets[order])
    blocks = [
        pa.compress(
            b"".join(
                bucket_records[name].copy().data for name in bucket_records.dtype.names
            ),
            "zstd",
            asbytes=True,
        )
        for bucket_records in map(records.take, np.split(order, starts[1:]))
    ]
    columns = {
        "bucket": buckets[order[starts]].astype(np.int32),
        "is_finding": np.full(len(blocks), is_finding),
    }
    batch = pa.record_batch({**columns, "n_records": lengths, "records": blocks})
    del order, blocks
    release_freed_memory()
    yield batch


def _unpack_records(blocks: pa.RecordBatch, dtype: np.dtype) -> Iterator[np.ndarray]:
    for n_records, block in zip(blocks["n_records"].to_pylist(), blocks["records"]):
        buffer = pa.decompress(block.as_buffer(), n_records * dtype.itemsize, "zstd")
        records = np.empty(n_records, dtype)
        for name, (field_dtype, offset) in dtype.fields.items():
            records[name] = np.frombuffer(
                buffer, field_dtype, n_records, offset * n_records
            )
        yield records
