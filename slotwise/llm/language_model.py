"""A hidden Markov language model, trained by Baum-Welch on a whole corpus, that scores whole texts.

A text's *tokens* are its ASCII-lowercased words plus one end token. A state emits a *symbol*: the end
token, one of the most frequent words, or a suffix class of the remaining words. A class emits a word
in proportion to its count plus 0.5, and reserves 0.5 for all of its unseen words.

The HMM's matrices therefore have a fixed size while the vocabulary is unbounded: word counts stay in
a distributed table. Only the counts of frequent words are shipped to tasks, which keeps every hot key
out of the join that fetches the rest. Words are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    sum_segments,
)
from slotwise.llm.hidden_markov import HiddenMarkovModel
from slotwise.llm.words import WordSpans, chunks, map_text_chunks, to_utf8_bytes
from slotwise.storage.scratch import stash, stashed

SMOOTHING = 0.5
OWN_SYMBOLS = 4096
NUM_SUFFIX_CLASSES = 2048
SUFFIX_BYTES = 3
FREQUENT_WORDS = 1 << 17
# Symbol ids in order: the end token, the class for unseen suffixes, the suffix classes, the most frequent words.
END = 0
UNSEEN = 1
FIRST_CLASS = 2
FIRST_WORD = 2 + NUM_SUFFIX_CLASSES

# Baum-Welch stores a vector per token, so training splits long texts into segments. Scoring never splits them.
TOKENS_PER_SEGMENT = 512
WARM_UP_PIECES, WARM_UP_PASSES = 400, 25
CHUNK_BYTES = 4 << 20
MAX_BUFFERED_WORDS = 1_000_000

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary shipped to tasks: the frequent ``words`` and their ``counts``, in descending order of count.
    ``weights`` holds the total smoothed count of each symbol's words, or 0 for a class not seen in training.
    """

    words: np.ndarray
    counts: np.ndarray
    weights: np.ndarray

    def read(
        self, texts: list[bytes]
    ) -> tuple[WordSpans, np.ndarray, np.ndarray, np.ndarray]:
        """Tokenise ``texts`` and return the words with their hashes, frequent-word indices (or -1) and symbols."""
        words = WordSpans.of(texts, lower=True)
        hashes = words.hashes().view(np.int64)
        indices = (
            pc.index_in(pa.array(hashes), pa.array(self.words)).fill_null(-1).to_numpy()
        )
        classes = _get_suffix_classes(words)
        symbols = np.where(self.weights[classes] > 0, classes, UNSEEN)
        symbols = np.where(
            (indices >= 0) & (indices < OWN_SYMBOLS), FIRST_WORD + indices, symbols
        )
        return words, hashes, indices, symbols.astype(np.uint16)


@dataclass(frozen=True)
class LanguageModel:
    """A model trained on ``n_tokens`` tokens, ``n_distinct`` of them distinct. ``counts`` maps ``word`` to its count ``n``."""

    states: HiddenMarkovModel
    lexicon: Lexicon
    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


def train_language_model(
    documents: DataFrame, n_states: int = 16, n_passes: int = 3
) -> LanguageModel:
    """Count the words of every ``text``, then run ``n_passes`` of Baum-Welch over the whole corpus.

    Each pass sums the expected counts per partition, then aggregates them in Spark. A random initial model
    would need many passes to differentiate its states, so it is first warmed up on ``WARM_UP_PIECES`` segments.
    A null or empty text is one end token, and duplicate rows all count. With no training rows, every text scores 0.
    """
    texts = documents.select(to_utf8_bytes().alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word long, symbol int, n long")
    counts = stash(
        partial_counts.groupBy("word").agg(
            F.min("symbol").alias("symbol"), F.sum("n").alias("n")
        )
    )
    n_texts = documents.count()
    lexicon, n_words, n_distinct_words = _build_lexicon(counts, n_texts)
    n_tokens = n_words + n_texts

    with stashed(
        texts.mapInArrow(
            partial(_encode_segments, lexicon), "symbols binary, is_opening boolean"
        )
    ) as segments:
        hmm = _select_initial_model(n_states, segments, lexicon, n_texts)
        for _ in range(n_passes):
            partition_counts = segments.mapInArrow(
                partial(_emit_nonzero_counts, hmm), "cell long, n double"
            )
            totals = (
                partition_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
            )
            expected_counts = hmm.no_counts()
            expected_counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
            hmm = HiddenMarkovModel.from_counts(expected_counts, lexicon.weights)
    return LanguageModel(
        hmm,
        lexicon,
        counts.drop("symbol"),
        n_texts,
        n_tokens,
        n_distinct_words + (n_texts > 0),
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` and ``unigram_score`` per row.

    ``score`` is the model's log10 probability of the whole text, and ``unigram_score`` is its log10 probability
    under a smoothed unigram model. Rows with null or duplicate ids or texts are all preserved.
    """
    schema = "n_tokens long, n_known long, log_counts double, log_context double, rare array<long>"
    components = map_text_chunks(
        partial(_compute_score_components, model.states, model.lexicon),
        schema,
        CHUNK_BYTES,
    ).alias("text")
    partial_scores = stash(
        documents.select("doc_id", components).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "text.*"
        )
    )
    rare_word_stats = (
        partial_scores.select("row", F.explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(1 + F.col("n") / SMOOTHING)).alias("log_rare"),
        )
    )
    log_words = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    unigram_score = (
        log_words
        + math.log10(model.n_texts + SMOOTHING)
        - F.col("n_tokens") * log_total
    )
    return partial_scores.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (
            F.col("n_known") + F.coalesce("n_rare", F.lit(0)) + int(model.n_texts > 0)
        ).alias("n_known"),
        (log_words + F.col("log_context") if model.n_texts else unigram_score).alias(
            "score"
        ),
        unigram_score.alias("unigram_score"),
    )


def _get_suffix_classes(words: WordSpans) -> np.ndarray:
    return FIRST_CLASS + (
        words.endings(SUFFIX_BYTES) % np.uint64(NUM_SUFFIX_CLASSES)
    ).astype(np.int32)


def _count_words(batches: Batches) -> Batches:
    """Yield partial word counts, aggregated map-side and flushed whenever the buffer fills."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        by_word = pa.concat_tables(tables).group_by("word", use_threads=False)
        totals = by_word.aggregate([("symbol", "min"), ("n", "sum")])
        return totals.select(["word", "symbol_min", "n_sum"]).rename_columns(
            ["word", "symbol", "n"]
        )

    buffer = []
    for batch in batches:
        for rows in chunks(batch["text"], CHUNK_BYTES):
            words = WordSpans.of(batch["text"][rows].to_pylist(), lower=True)
            tokens = {
                "word": words.hashes().view(np.int64),
                "symbol": _get_suffix_classes(words),
                "n": np.ones_like(words.starts),
            }
            buffer.append(merge_counts([pa.table(tokens)]))
            if sum(map(len, buffer)) > MAX_BUFFERED_WORDS:
                yield from merge_counts(buffer).to_batches()
                buffer = []
    yield from merge_counts(buffer).to_batches() if buffer else ()


def _build_lexicon(counts: DataFrame, n_texts: int) -> tuple[Lexicon, int, int]:
    """Return the lexicon, the total word count and the distinct word count."""
    # Log-frequency buckets are 0.1 wide, so there are only a few hundred however large the corpus is.
    bucket = F.floor(10 * F.log("n"))
    n_cumulative, min_bucket = 0, math.inf
    for bucket_id, n_words in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        n_cumulative += n_words
        min_bucket = bucket_id if n_cumulative <= FREQUENT_WORDS else min_bucket
    frequent = (
        counts.where(bucket >= min_bucket)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    words, classes, n = (frequent[name].to_numpy() for name in ("word", "symbol", "n"))

    class_totals = counts.groupBy("symbol").agg(F.sum("n"), F.count("*")).toArrow()
    symbols, n_words, n_distinct = (
        column.to_numpy() for column in class_totals.columns
    )
    weights = np.concatenate([np.zeros(FIRST_WORD), n[:OWN_SYMBOLS] + SMOOTHING])
    weights[symbols] = n_words + SMOOTHING * n_distinct
    np.subtract.at(weights, classes[:OWN_SYMBOLS], weights[FIRST_WORD:])
    weights[:FIRST_WORD] += SMOOTHING * (weights[:FIRST_WORD] > 0)
    weights[END], weights[UNSEEN] = n_texts + SMOOTHING, SMOOTHING
    return Lexicon(words, n, weights), int(n_words.sum()), int(n_distinct.sum())


def _encode_segments(lexicon: Lexicon, batches: Batches) -> Batches:
    for batch in batches:
        for rows in chunks(batch["text"], CHUNK_BYTES):
            words, _, _, symbols = lexicon.read(batch["text"][rows].to_pylist())
            n_segments = words.counts // TOKENS_PER_SEGMENT + 1
            offsets_in_text = TOKENS_PER_SEGMENT * concat_ranges(0, n_segments)
            starts = (
                lengths_to_offsets(words.counts + 1)[lengths_to_segment_ids(n_segments)]
                + offsets_in_text
            )
            segments = np.split(np.insert(symbols, words.bounds[1:], END), starts[1:])
            yield pa.record_batch(
                {
                    "symbols": [segment.tobytes() for segment in segments],
                    "is_opening": offsets_in_text == 0,
                }
            )


def _unpack_segments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the symbols, lengths and ``is_opening`` flags for each chunk of segments."""
    for batch in batches:
        for rows in chunks(batch["symbols"], 1 << 19):
            segments = batch["symbols"][rows]
            symbols = np.frombuffer(b"".join(segments.to_pylist()), np.uint16)
            byte_lengths = pc.binary_length(segments)
            is_text_start = batch["is_opening"][rows].to_numpy(zero_copy_only=False)
            yield symbols, byte_lengths.to_numpy() // symbols.itemsize, is_text_start


def _sum_expected_counts(
    hmm: HiddenMarkovModel, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    return sum(
        (hmm.expected_counts(*segments) for segments in _unpack_segments(batches)),
        hmm.no_counts(),
    )


def _emit_nonzero_counts(hmm: HiddenMarkovModel, batches: Batches) -> Batches:
    counts = _sum_expected_counts(hmm, batches).ravel()
    yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts != 0]})


def _select_initial_model(
    n_states: int, segments: DataFrame, lexicon: Lexicon, n_texts: int
) -> HiddenMarkovModel:
    """Warm up three initial models on a sample and return the one with the highest likelihood.

    Sticky states learn topics, frequently switching states learn word classes, and grouped states learn both.
    """
    sample_hash = F.xxhash64("symbols", "is_opening")
    candidates = segments.where(
        F.pmod(sample_hash, F.lit(max(n_texts // WARM_UP_PIECES, 1))) == 0
    )
    sample = (
        candidates.distinct()
        .orderBy(sample_hash)
        .limit(WARM_UP_PIECES)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )

    def fit_on_sample(group_size: int) -> HiddenMarkovModel:
        hmm = HiddenMarkovModel.at_random(lexicon.weights, n_states, group_size)
        for _ in range(WARM_UP_PASSES):
            hmm = HiddenMarkovModel.from_counts(
                _sum_expected_counts(hmm, sample), lexicon.weights
            )
        return hmm

    def log_likelihood(hmm: HiddenMarkovModel) -> float:
        return sum(
            hmm.log10_likelihoods(symbols, lengths).sum()
            for symbols, lengths, _ in _unpack_segments(sample)
        )

    return max(
        map(fit_on_sample, (1, math.isqrt(n_states), n_states)), key=log_likelihood
    )


def _compute_score_components(
    hmm: HiddenMarkovModel, lexicon: Lexicon, texts: list[bytes]
) -> pa.Array:
    """Compute each text's score components, treating ``rare`` words as unseen because tasks lack their counts."""
    words, hashes, indices, symbols = lexicon.read(texts)
    is_frequent = indices >= 0
    n_frequent = sum_segments(is_frequent, words.bounds)
    log_counts = np.log10(np.append(lexicon.counts, 0) + SMOOTHING)[indices]
    log_weights = np.log10(np.maximum(lexicon.weights, SMOOTHING))[symbols]
    log_likelihoods = hmm.log10_likelihoods(
        np.insert(symbols, words.bounds[1:], END), words.counts + 1
    )
    return to_struct_array(
        n_tokens=words.counts + 1,
        n_known=n_frequent,
        log_counts=sum_segments(log_counts, words.bounds),
        log_context=log_likelihoods - sum_segments(log_weights, words.bounds),
        rare=to_list_array(hashes[~is_frequent], words.counts - n_frequent),
    )
