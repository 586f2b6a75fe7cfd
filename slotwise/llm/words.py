"""Word tokenisation helpers for column expressions and for arrays within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwise.llm.arrays import (
    lengths_to_offsets,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    release_freed_memory,
    find_runs,
    sum_segments,
)

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITESPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def to_utf8_bytes(text_col: str = "text") -> Column:
    """Cast a text column to bytes, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")


def sanitize_text() -> Column:
    """Replace invalid UTF-8 in the ``text`` column, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, about ``chunk_bytes`` each, to bound a task's memory usage."""
    release_freed_memory()
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    for start, length in zip(*find_runs(offsets // chunk_bytes)):
        yield slice(start, start + length)
    release_freed_memory()


def map_arrow_batches(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF, returning a column of ``return_type``."""

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    # Mark as nondeterministic so the optimizer does not duplicate the call during filter pushdown.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(*columns)


def map_text_chunks(
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column in chunks of rows, returning a column of ``return_type``."""

    def process_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk].to_pylist()) for chunk in chunks(texts, chunk_bytes)]
        )

    return map_arrow_batches(process_chunks, return_type, to_utf8_bytes())


@dataclass(frozen=True)
class WordSpans:
    """Word offsets for a batch of texts: word i is ``data[starts[i]:ends[i]]``, and text j has ``counts[j]`` words."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        texts: Sequence[bytes],
        *,
        lower: bool = False,
        separators: bytes = WHITESPACE,
    ) -> WordSpans:
        """Split UTF-8 ``texts`` on ``separators``. ``lower`` only lowercases ASCII letters."""
        separator = separators[:1]
        data = separator.join([b"", *texts, separator * 8])
        data = data.lower() if lower else data
        in_word = np.frombuffer(
            data.translate(bytes(code not in separators for code in range(256))), bool
        )
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        text_offsets = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        return cls(data, starts, ends, np.diff(np.searchsorted(starts, text_offsets)))

    @property
    def bounds(self) -> np.ndarray:
        return lengths_to_offsets(self.counts)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_segment_ids(self.counts)

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at ``indices``."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_separators.take(2 * indices)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, stable across processes."""
        lengths = self.ends - self.starts
        hashes = mix64(self._load(self.starts, lengths)) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_blocks)
        offsets = 8 * concat_ranges(1, n_extra_blocks)
        extra_blocks = self._load(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_words] += sum_segments(
            mix64(extra_blocks ^ mix64(offsets)), lengths_to_offsets(n_extra_blocks)
        )
        return mix64(hashes)

    def endings(self, n_bytes: int) -> np.ndarray:
        """Hash the last ``n_bytes`` (at most eight) of each word."""
        starts = np.maximum(self.starts, self.ends - n_bytes)
        return mix64(self._load(starts, self.ends - starts))

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] << (64 - 8 * np.minimum(lengths, 8)).astype(
            np.uint64
        )
