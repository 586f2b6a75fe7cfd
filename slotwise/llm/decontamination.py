"""Benchmark decontamination: detect n-gram overlap with benchmarks to keep evaluation data out of training."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    sum_segments,
)
from slotwise.llm.documents import (
    document_key,
    unique_column_name,
    with_struct_fields,
    join_document_results,
)
from slotwise.llm.words import (
    NON_ALPHANUMERIC,
    WordSpans,
    map_text_chunks,
    to_utf8_bytes,
)
from slotwise.llm.wu_manber import WuManber
from slotwise.operators.unions import union_all
from slotwise.storage.scratch import stash

BYTES_PER_PASS = 4 << 20

_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"
_HIT_ARRAY_COLUMNS = ("hit_words", "item_ids")


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    bytes_per_pass: int = BYTES_PER_PASS,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (positions of matched words) and the matched ``item_ids`` as sorted strings.

    Words are runs of letters and digits. Non-ASCII characters count as letters, and A to Z are lowercased.
    The patterns are all n-grams of ``window`` words in the items of ``benchmark`` (``item_id``, ``text``);
    a shorter item is a single pattern. A word is a hit if it falls within a pattern match.

    All rows are returned. Null or empty texts and items have no words. Rows with the same ``item_id`` count
    as one item, and items with a null id produce hits but are omitted from ``item_ids``. The lookup tables
    are sent to every task to avoid shuffling the corpus. To limit their size, the benchmark is measured and
    split into passes of about ``bytes_per_pass``. Each pass reads ``documents`` once and stores only its hits.
    """
    hits, stored_hits = _search_benchmark(documents, benchmark, window, bytes_per_pass)
    if stored_hits is None:
        return with_struct_fields(documents, hits)

    union_exprs = (
        F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
        for name in _HIT_ARRAY_COLUMNS
    )
    hits_col = unique_column_name(documents, "found")
    stored_hits_col = unique_column_name(documents, "earlier")
    joined = join_document_results(
        documents,
        stash(stored_hits.groupBy("doc_id", "text_hash").agg(*union_exprs)),
        stored_hits_col,
    )
    merged_hits = F.col(hits_col)
    for name in _HIT_ARRAY_COLUMNS:
        merged_array = F.sort_array(
            F.array_union(F.col(hits_col)[name], F.col(stored_hits_col)[name])
        )
        merged_hits = merged_hits.withField(
            name, F.coalesce(merged_array, F.col(hits_col)[name])
        )
    return with_struct_fields(joined.withColumn(hits_col, hits), merged_hits).drop(
        hits_col, stored_hits_col
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    bytes_per_pass: int = BYTES_PER_PASS,
) -> DataFrame:
    """Return the rows in which :func:`mark_contamination` finds no hits, with only the input columns."""
    hits, stored_hits = _search_benchmark(documents, benchmark, window, bytes_per_pass)
    if stored_hits is not None:
        contaminated_keys = stash(stored_hits.select("doc_id", "text_hash").distinct())
        documents = join_document_results(
            documents,
            contaminated_keys,
            unique_column_name(documents, "earlier"),
            "left_anti",
        )
    return documents.where(F.size(hits["hit_words"]) == 0)


def _search_benchmark(
    documents: DataFrame, benchmark: DataFrame, window: int, bytes_per_pass: int
) -> tuple[Column, DataFrame | None]:
    """Return one pass as a lazy column expression, plus the materialised hits of the other passes, if any."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes().alias("text")
    ).distinct()
    n_passes = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.length("text") + 16)).first()[0] or 0) / bytes_per_pass
        ),
    )

    def build_hits_column(pass_index: int) -> Column:
        pass_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == pass_index
        )
        return map_text_chunks(
            _BenchmarkMatcher.of(pass_items.toArrow(), window).find_in, _HITS_SCHEMA
        )

    stored_hits = [
        stash(_select_distinct_hits(documents, build_hits_column(pass_index)))
        for pass_index in range(1, n_passes)
    ]
    return build_hits_column(0), union_all(stored_hits) if stored_hits else None


def _select_distinct_hits(documents: DataFrame, hits: Column) -> DataFrame:
    """Return one row per document with hits, deduplicating repeated documents."""
    document_hits = documents.select(*document_key(), hits.alias("hits")).select(
        "doc_id", "text_hash", "hits.*"
    )
    return document_hits.where(F.size("hit_words") > 0).drop("n_words").distinct()


@dataclass(frozen=True)
class _BenchmarkMatcher:
    """Matches the distinct n-grams of benchmark items. ``searches`` pairs each automaton with its items per pattern."""

    item_ids: pa.Array
    spellings: pa.Array
    searches: list[tuple[WuManber, pa.ListArray]]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkMatcher:
        words = WordSpans.of(
            items["text"].to_pylist(), lower=True, separators=NON_ALPHANUMERIC
        )
        word_hashes = words.hashes()
        word_bytes = words.spellings(np.arange(len(words.starts)))
        word_ids = word_bytes.dictionary_encode().indices.to_numpy()
        item_ids = items["item_id"].drop_null().unique().sort()
        item_indices = pc.index_in(items["item_id"], item_ids).combine_chunks()

        # Build one matcher per pattern length, as a short pattern would reduce the shift distance for all patterns.
        searches = []
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]):
            n_windows = np.where(lengths == length, words.counts - length + 1, 0)
            starts = concat_ranges(words.bounds[:-1], n_windows)
            order = np.lexsort([word_ids[starts + offset] for offset in range(length)])
            run_starts, n_items = find_runs(
                *(word_ids[starts[order] + offset] for offset in range(length))
            )
            matcher = WuManber.of(
                word_hashes, starts[order[run_starts]], np.full(len(run_starts), length)
            )
            searches.append(
                (
                    matcher,
                    to_list_array(
                        item_indices.take(lengths_to_segment_ids(n_windows)[order]),
                        n_items,
                    ),
                )
            )
        return cls(item_ids, word_bytes, searches)

    def find_in(self, texts: list[bytes]) -> pa.Array:
        words = WordSpans.of(texts, lower=True, separators=NON_ALPHANUMERIC)
        word_hashes = words.hashes()
        offsets = words.bounds
        is_hit = np.zeros(len(word_hashes), bool)
        pair_chunks = [np.empty(0, np.int64)]
        for matcher, items_by_pattern in self.searches:
            starts, pattern_ids = matcher.search(word_hashes)
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            lengths = matcher.lengths[pattern_ids]
            # The search compares hashes over the concatenated texts, so reject collisions and matches that span texts.
            expected = self.spellings.take(
                concat_ranges(matcher.starts[pattern_ids], lengths)
            )
            is_mismatch = pc.not_equal(
                words.spellings(concat_ranges(starts, lengths)), expected
            ).to_numpy(zero_copy_only=False)
            is_match = (sum_segments(is_mismatch, lengths_to_offsets(lengths)) == 0) & (
                starts + lengths <= offsets[text_indices + 1]
            )
            is_hit[concat_ranges(starts[is_match], lengths[is_match])] = True

            text_pattern_pairs = np.unique(
                text_indices[is_match] << 32 | pattern_ids[is_match]
            )
            items = items_by_pattern.take(text_pattern_pairs & 0xFFFFFFFF)
            text_item_pairs = pc.add(
                np.repeat(
                    text_pattern_pairs >> 32 << 32, items.value_lengths().to_numpy()
                ),
                items.flatten(),
            )
            pair_chunks.append(text_item_pairs.drop_null().to_numpy())

        text_item_pairs = np.unique(np.concatenate(pair_chunks))
        n_hits = sum_segments(is_hit, offsets)
        positions = np.flatnonzero(is_hit) - np.repeat(offsets[:-1], n_hits)
        return to_struct_array(
            n_words=words.counts,
            hit_words=to_list_array(positions.astype(np.int32), n_hits),
            item_ids=to_list_array(
                self.item_ids.take(text_item_pairs & 0xFFFFFFFF),
                np.bincount(text_item_pairs >> 32, minlength=len(texts)),
            ),
        )
