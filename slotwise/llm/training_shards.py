"""Write a corpus as shards of token ids, pre-shuffled into training order.

Documents are tokenised, terminated with an end-of-text token and concatenated. The token stream is split
into fixed-length *sequences*. A keyed permutation assigns each sequence a *slot* in the training order,
and a *shard* is a file of raw ids for a range of slots. Every sequence has the same size, so a trainer
reads the shards sequentially and can resume at any slot with a single seek.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, groupby, islice
from operator import itemgetter
from urllib.parse import quote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.arrays import lengths_to_offsets, find_runs
from slotwise.llm.feistel import FeistelPermutation
from slotwise.llm.tokenizer import Tokenizer, Vocabulary
from slotwise.llm.words import chunks, sanitize_text
from slotwise.storage.scratch import stash, stashed

MANIFEST_FILENAME = "manifest.json"
BLOCK_BYTES = 2 << 20
# Map Hadoop connector URI schemes to their PyArrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_BLOCKS_SCHEMA = (
    "file string, file_offset long, split long, start long, n_tokens long, "
    "doc_ids array<long>, lengths array<long>, tokens binary"
)
_SEGMENTS_SCHEMA = "shard int, slot long, sequence long, start int, n_tokens int, doc_ids array<long>, tokens binary"
_INDEX_SCHEMA = "slot long, sequence long, path string, byte_offset long, n_tokens int, doc_ids array<long>, crc32 long"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate a slot and identify the sequence it holds."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    n_phases: int
    key: str
    vocabulary: str
    id_type: str
    end_of_text: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.id_type).itemsize

    def slots_of(self, sequences: np.ndarray) -> np.ndarray:
        """Map sequence indices to slots, permuting each equal-sized phase of the stream within its own range."""
        slots = np.empty_like(sequences)
        phase_length = -(-self.n_sequences // self.n_phases)
        phases, offsets = np.divmod(sequences, phase_length)
        for phase in np.unique(phases).tolist():
            phase_start = phase * phase_length
            permutation = FeistelPermutation(
                min(phase_length, self.n_sequences - phase_start), f"{self.key}/{phase}"
            )
            slots[phases == phase] = phase_start + permutation.apply(
                offsets[phases == phase]
            )
        return slots


def write_training_shards(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    *,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    n_phases: int = 1,
) -> DataFrame:
    """Write the shards and then the manifest to ``folder``, and return the shard index.

    The index has one row per sequence: ``slot``, ``sequence`` (its position in the stream), ``path``,
    ``byte_offset``, ``n_tokens`` (excluding the last sequence's end-of-text padding), its ``doc_ids`` and the
    ``crc32`` of its bytes. The stream follows the storage order of the rows: by file number and offset, or
    by partition for non-file sources. The output is deterministic for a given row order and ``key``.
    To preserve a curriculum, use multiple phases: sequences are only shuffled within their phase.

    Every row is written, including duplicates and rows with a null id. A null or empty text yields only an
    end-of-text token, and empty input yields a manifest with no shards. Shards are written atomically, so
    failed tasks are safe to retry. ``folder`` must be accessible from all executors and must not already
    contain a manifest.
    """
    shape = sequence_length, sequences_per_shard, n_phases
    if min(shape) < 1:
        raise ValueError(
            "the sizes of sequences and shards and the number of phases must be positive"
        )
    fs, root = _resolve_file_system(folder)
    if fs.get_file_info(f"{root}/{MANIFEST_FILENAME}").is_file:
        raise FileExistsError(f"{folder} already holds training shards")
    fs.create_dir(root)

    texts = documents.select(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("file_offset"),
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long"),
        sanitize_text().cast("binary").alias("text"),
    )
    with stashed(
        texts.mapInArrow(partial(_tokenize_blocks, vocabulary), _BLOCKS_SCHEMA)
    ) as blocks:
        # Safe to collect: one row per input split, and Spark already keeps a list of those.
        storage_order = F.length("file"), "file", "file_offset", "split"
        splits = sorted(
            blocks.groupBy(*storage_order)
            .agg(F.sum("n_tokens").alias("size"))
            .collect()
        )
        *starts, n_tokens = accumulate((split["size"] for split in splits), initial=0)
        split_starts = {split["split"]: start for split, start in zip(splits, starts)}
        layout = ShardLayout(
            n_tokens,
            *shape,
            key,
            vocabulary.name,
            vocabulary.id_type,
            vocabulary.end_of_text,
        )
        # Slots are contiguous, so the partition boundaries are known without sampling.
        index = stash(
            blocks.mapInArrow(
                partial(_split_at_sequence_boundaries, layout, split_starts),
                _SEGMENTS_SCHEMA,
            )
            .repartitionById(max(layout.n_shards, 1), "shard")
            .sortWithinPartitions("slot", "start")
            .mapInArrow(
                partial(_write_shards, layout, _to_absolute_path(folder)), _INDEX_SCHEMA
            )
        )
    _publish(
        fs,
        f"{root}/{MANIFEST_FILENAME}",
        [json.dumps(asdict(layout), indent=2).encode()],
    )
    return index


def read_layout(folder: str) -> ShardLayout:
    fs, root = _resolve_file_system(folder)
    with fs.open_input_stream(f"{root}/{MANIFEST_FILENAME}") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Does not require a Spark session."""
    layout = read_layout(folder)
    fs, root = _resolve_file_system(folder)
    for shard, slots in groupby(
        range(first_slot, layout.n_sequences),
        lambda slot: slot // layout.sequences_per_shard,
    ):
        with fs.open_input_file(_shard_path(root, shard)) as file:
            file.seek(
                max(first_slot - shard * layout.sequences_per_shard, 0) * layout.stride
            )
            for _ in slots:
                yield np.frombuffer(file.read(layout.stride), layout.id_type)


def _to_absolute_path(folder: str) -> str:
    return folder if urlparse(folder).scheme else os.path.abspath(folder)


def to_arrow_uri(folder: str) -> str:
    """Convert a Spark-style path (Hadoop schemes, no percent-encoding) to a PyArrow URI."""
    scheme, host, path = re.fullmatch(
        r"(?s)(?:([^:/]+):(?://([^/]*))?)?(.*)", _to_absolute_path(folder)
    ).groups("")
    return f"{ARROW_SCHEMES.get(scheme, scheme or 'file')}://{host}{quote(path)}"


def _resolve_file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(to_arrow_uri(folder))


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def _publish(fs: pyarrow.fs.FileSystem, path: str, parts: list[bytes]) -> None:
    """Write to a temporary file unique to this attempt, then rename it to ``path``."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        stream.writelines(parts)
    fs.move(temp_path, path)


def _compress_bytes(data: bytes) -> bytes:
    """Compress with zstd to shrink the two intermediate copies of the tokens on disk (blocks and shuffle files)."""
    return pa.Codec("zstd", compression_level=3).compress(data, asbytes=True)


def _compress_token_ids(ids: np.ndarray) -> bytes:
    """Compress ids as frequency ranks split into byte planes, which saves 20% over plain ids."""
    counts = np.bincount(ids)
    ids_by_frequency = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    ranks = np.zeros(len(counts), ids.dtype)
    ranks[ids_by_frequency] = np.arange(len(ids_by_frequency))
    planes = (
        np.append(ranks[ids], ids_by_frequency.astype(ids.dtype))
        .view(np.uint8)
        .reshape(-1, ids.itemsize)
        .T
    )
    return planes.size.to_bytes(8, "little") + _compress_bytes(planes.tobytes())


def _decompress_token_ids(compressed: bytes, n_ids: int, id_type: str) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(compressed[8:], int.from_bytes(compressed[:8], "little"), "zstd"),
        np.uint8,
    )
    values = (
        np.column_stack(np.split(planes, np.dtype(id_type).itemsize))
        .view(id_type)
        .ravel()
    )
    return values[n_ids:][values[:n_ids]]


def _tokenize_blocks(vocabulary: Vocabulary, batches: Batches) -> Batches:
    """Tokenise documents into blocks, each with its ``split`` (the split's first row id) and ``start`` offset in it."""
    tokenizer = Tokenizer(vocabulary)
    location = None
    split = 0
    start = 0
    for batch in batches:
        file_ids = batch["file"].dictionary_encode().indices.to_numpy()
        for run in zip(*find_runs(file_ids, batch["file_offset"].to_numpy())):
            rows = batch.slice(*run)
            if location != (
                location := (rows["file"][0].as_py(), rows["file_offset"][0].as_py())
            ):
                split, start = rows["row"][0].as_py(), 0
            tokenized = tokenizer.tokenize(rows["text"])
            for chunk in chunks(rows["text"], BLOCK_BYTES):
                encoded = list(islice(tokenized, chunk.stop - chunk.start))
                ids = np.frombuffer(b"".join(encoded), vocabulary.id_type)
                doc_ids = pa.ListArray.from_arrays(
                    [0, len(encoded)], rows["doc_id"][chunk]
                )
                lengths = [len(doc) // ids.itemsize for doc in encoded]
                yield pa.record_batch(
                    [
                        [location[0]],
                        [location[1]],
                        [split],
                        [start],
                        [len(ids)],
                        doc_ids,
                        [lengths],
                        [_compress_token_ids(ids)],
                    ],
                    names=[
                        "file",
                        "file_offset",
                        "split",
                        "start",
                        "n_tokens",
                        "doc_ids",
                        "lengths",
                        "tokens",
                    ],
                )
                start += len(ids)


def _split_at_sequence_boundaries(
    layout: ShardLayout, split_starts: dict[int, int], batches: Batches
) -> Batches:
    """Split blocks into segments at sequence boundaries. Only sequences that span blocks have multiple segments."""
    for block in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        ids = _decompress_token_ids(block["tokens"], block["n_tokens"], layout.id_type)
        block_start = split_starts[block["split"]] + block["start"]
        starts = np.maximum(
            np.arange(
                -(block_start % layout.sequence_length),
                len(ids),
                layout.sequence_length,
            ),
            0,
        )
        ends = np.append(starts[1:], len(ids))
        sequences, offsets = np.divmod(block_start + starts, layout.sequence_length)
        slots = layout.slots_of(sequences)
        doc_offsets = lengths_to_offsets(block["lengths"])
        doc_ranges = zip(
            np.searchsorted(doc_offsets, starts, "right") - 1,
            np.searchsorted(doc_offsets, ends),
        )
        yield pa.record_batch(
            {
                "shard": (slots // layout.sequences_per_shard).astype(np.int32),
                "slot": slots,
                "sequence": sequences,
                "start": offsets.astype(np.int32),
                "n_tokens": (ends - starts).astype(np.int32),
                "doc_ids": pa.array(
                    [block["doc_ids"][low:high] for low, high in doc_ranges],
                    pa.list_(pa.int64()),
                ),
                "tokens": [
                    _compress_bytes(segment.tobytes())
                    for segment in np.split(ids, starts[1:])
                ],
            }
        )


def _write_shards(layout: ShardLayout, folder: str, batches: Batches) -> Batches:
    fs, root = _resolve_file_system(folder)
    eot_bytes = np.array(layout.end_of_text, layout.id_type).tobytes()
    segments = (segment for batch in batches for segment in batch.to_pylist())
    for shard, shard_segments in groupby(segments, itemgetter("shard")):
        records, index = [], []
        for (slot, sequence), sequence_segments in groupby(
            shard_segments, itemgetter("slot", "sequence")
        ):
            record, doc_ids = b"", []
            for segment in sequence_segments:
                record += pa.decompress(
                    segment["tokens"],
                    segment["n_tokens"] * len(eot_bytes),
                    "zstd",
                    asbytes=True,
                )
                doc_ids += segment["doc_ids"]
            n_tokens = len(record) // len(eot_bytes)
            record += eot_bytes * (layout.sequence_length - n_tokens)
            location = _shard_path(folder, shard), len(records) * layout.stride
            index.append(
                (slot, sequence, *location, n_tokens, doc_ids, zlib.crc32(record))
            )
            records.append(record)
        _publish(fs, _shard_path(root, shard), records)
        types = [
            pa.int64(),
            pa.int64(),
            pa.string(),
            pa.int64(),
            pa.int32(),
            pa.list_(pa.int64()),
            pa.int64(),
        ]
        names = [
            "slot",
            "sequence",
            "path",
            "byte_offset",
            "n_tokens",
            "doc_ids",
            "crc32",
        ]
        yield pa.record_batch(list(map(pa.array, zip(*index), types)), names=names)
