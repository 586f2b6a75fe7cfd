"""Cross-document passage deduplication using Rabin-Karp hashes of sliding word windows."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)
from slotwise.llm.census import (
    FingerprintAggregation,
    make_records,
    sort_and_deduplicate,
    aggregate_fingerprints,
)
from slotwise.llm.documents import (
    document_key,
    unique_column_name,
    join_document_results,
)
from slotwise.llm.words import WordSpans, chunks, map_arrow_batches, to_utf8_bytes
from slotwise.storage.scratch import stash

# Modulus and base of three independent hashes. The moduli are the largest primes below 2**32.
RABIN_KARP_PARAMS = (
    (4294967291, 2654435761),
    (4294967279, 2246822519),
    (4294967231, 3266489917),
)
BYTES_PER_WORD = 6

_WINDOW_DTYPE = np.dtype(
    [
        ("route", "u4"),
        ("key", "u8"),
        ("owner", "i8"),
        ("text_hash", "i8"),
        ("start", "i4"),
    ]
)
_REPEAT_DTYPE = np.dtype([("owner", "i8"), ("text_hash", "i8"), ("start", "i4")])
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def find_repeated_spans(documents: DataFrame, window: int = 50) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``spans`` for each document that repeats part of one with a smaller id.

    A *window* is ``window`` consecutive words, compared verbatim. ``spans`` are the maximal intervals
    ``[start, end)`` of word positions covered by repeated windows. Repeats confined to a single
    document are ignored, as are documents with a null id.

    Two of a window's hashes form its key and the third selects its bucket. Buckets have a fixed size, so
    the collision probability per window stays near 1e-13 regardless of corpus size.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = documents.select(*document_key(), to_utf8_bytes().alias("text")).where(
        F.col("doc_id").isNotNull()
    )
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    aggregation = FingerprintAggregation(
        _WINDOW_DTYPE,
        _REPEAT_DTYPE,
        extract=partial(_hash_windows, window),
        thin=_split_first_and_repeats,
        settle=lambda windows: _split_first_and_repeats(windows)[1],
        conclude=partial(_merge_repeated_windows, window),
        schema=f"doc_id long, text_hash long, spans {_SPANS_SCHEMA}",
    )
    return aggregate_fingerprints(texts, aggregation, n_bytes // BYTES_PER_WORD)


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove repeated spans from each ``text``, and add ``n_words``, ``n_removed`` and ``removed_spans``.

    :func:`find_repeated_spans` runs on the original input, so a passage stays in the first document that
    contains it. Whitespace in the remaining text is preserved. Every row is returned, and duplicate rows
    get identical results. A null text stays null and has no words. ``documents`` is scanned three times.
    """
    repeats_col = unique_column_name(documents, "found")
    cleaned_col = unique_column_name(documents, "cut")
    spans = F.coalesce(F.col(repeats_col)["spans"], F.array().cast(_SPANS_SCHEMA))
    output_columns = {
        "text": F.coalesce(F.col(cleaned_col)["kept"].cast("string"), "text"),
        "n_words": F.col(cleaned_col)["n_words"],
        "n_removed": F.col(cleaned_col)["n_removed"],
        "removed_spans": spans,
    }
    return (
        join_document_results(
            documents, stash(find_repeated_spans(documents, window)), repeats_col
        )
        .withColumn(
            cleaned_col,
            map_arrow_batches(
                _remove_spans,
                "kept binary, n_words long, n_removed long",
                to_utf8_bytes(),
                spans,
            ),
        )
        .withColumns(output_columns)
        .drop(repeats_col, cleaned_col)
    )


def rabin_karp(symbols: np.ndarray, window: int, modulus: int, base: int) -> np.ndarray:
    """Compute the polynomial hash of every ``window`` consecutive symbols.

    A rolling hash advances one symbol at a time and cannot be vectorised. Instead, all windows are
    extended together using double-and-add over the bits of the window length.
    """
    digits = symbols % np.uint64(modulus)

    def combine_hashes(
        left: np.ndarray, n_left: int, right: np.ndarray, n_right: int
    ) -> np.ndarray:
        suffix_hashes = right[n_left:]
        return (
            left[: len(suffix_hashes)] * np.uint64(pow(base, n_right, modulus))
            + suffix_hashes
        ) % np.uint64(modulus)

    hashes, length = digits, 1
    for bit in f"{window:b}"[1:]:
        hashes = combine_hashes(hashes, length, hashes, length)
        length = 2 * length
        if bit == "1":
            hashes = combine_hashes(hashes, length, digits, 1)
            length = length + 1
    return hashes


def _hash_windows(window: int, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for rows in chunks(batch["text"]):
        chunk = batch[rows]
        words = WordSpans.of(chunk["text"].to_pylist())
        word_hashes, n_windows = words.hashes(), np.maximum(
            words.counts - window + 1, 0
        )
        valid_starts, text_ids = concat_ranges(
            words.bounds[:-1], n_windows
        ), lengths_to_segment_ids(n_windows)
        high, low, bucket_hash = (
            rabin_karp(word_hashes, window, *params)[valid_starts]
            for params in RABIN_KARP_PARAMS
        )
        yield make_records(
            _WINDOW_DTYPE,
            route=bucket_hash,
            key=high << np.uint64(32) | low,
            owner=chunk["doc_id"].to_numpy()[text_ids],
            text_hash=chunk["text_hash"].to_numpy()[text_ids],
            start=concat_ranges(0, n_windows),
        )


def _split_first_and_repeats(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each window's occurrences into those with the smallest document id in this input and the later repeats."""
    windows = sort_and_deduplicate(windows, ["key", "owner", "text_hash", "start"])
    starts, lengths = find_runs(windows["key"])
    is_repeat = windows["owner"] > np.repeat(windows["owner"][starts], lengths)
    repeats = windows.compress(is_repeat)
    return windows.compress(~is_repeat), make_records(
        _REPEAT_DTYPE, **{name: repeats[name] for name in _REPEAT_DTYPE.names}
    )


def _merge_repeated_windows(window: int, repeats: np.ndarray) -> pa.RecordBatch:
    """Merge each document's overlapping or adjacent repeated windows into spans."""
    repeats = sort_and_deduplicate(repeats, _REPEAT_DTYPE.names)
    doc_ids, text_hashes, starts = (repeats[name] for name in _REPEAT_DTYPE.names)
    n_gaps_before = np.cumsum(np.diff(starts, prepend=0) > window)
    first_window, n_windows = find_runs(doc_ids, text_hashes, n_gaps_before)
    spans = to_struct_array(
        start=starts[first_window], end=starts[first_window + n_windows - 1] + window
    )
    first_span, n_spans = find_runs(doc_ids[first_window], text_hashes[first_window])
    doc_starts = first_window[first_span]
    return pa.record_batch(
        {
            "doc_id": doc_ids[doc_starts],
            "text_hash": text_hashes[doc_starts],
            "spans": to_list_array(spans, n_spans),
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed (null if unchanged), plus its total and removed word counts."""
    n_words = np.concatenate(
        [WordSpans.of(texts[rows].to_pylist()).counts for rows in chunks(texts)]
    )
    intervals = [
        [(span["start"], span["end"]) for span in row] for row in spans.to_pylist()
    ]
    cleaned_texts = [
        _remove_word_intervals(text.as_py(), row) if row else None
        for text, row in zip(texts, intervals)
    ]
    n_removed = np.array(
        [sum(end - start for start, end in row) for row in intervals], np.int64
    )
    return to_struct_array(
        kept=pa.array(cleaned_texts, pa.binary()), n_words=n_words, n_removed=n_removed
    )


def _remove_word_intervals(text: bytes, intervals: list[tuple[int, int]]) -> bytes:
    """Remove each interval of words along with its trailing whitespace."""
    offsets = np.append(WordSpans.of([text]).starts - 1, len(text))
    boundaries = [0, *offsets[np.ravel(intervals)], len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
