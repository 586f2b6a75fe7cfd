"""Document quality scoring using a factorisation machine over word, structure and metadata features."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from slotwise.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    mix64,
    lengths_to_segment_ids,
    release_freed_memory,
    find_runs,
    sigmoid,
    sum_segments,
)
from slotwise.llm.documents import sample_labelled_documents
from slotwise.llm.factorisation import FactorisationMachine, SparseRows
from slotwise.llm.words import WordSpans, chunks, map_arrow_batches, to_utf8_bytes

# Character classes measured as a fraction of the text: uppercase, digits, prose punctuation, other symbols, newlines.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:!?'\"()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
N_STATISTICS = len(CHARACTER_CLASSES) + 8
# Each statistic is encoded as this many piecewise linear ramp features, so its effect can be nonlinear.
RAMPS_PER_STATISTIC = 6
METADATA_BUCKETS = 1024
MAX_LOG_ODDS = 40.0


@dataclass(frozen=True)
class QualityModel:
    machine: FactorisationMachine
    metadata: tuple[str, ...]
    word_buckets: int


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    *,
    max_rows: int = 20_000,
    word_buckets: int = 1 << 15,
    rank: int = 8,
    n_steps: int = 600,
) -> QualityModel:
    """Train a quality classifier on ``labels`` (``doc_id``; ``label`` 1 for high quality, 0 for low).

    Executors extract features for at most ``max_rows`` documents from :func:`sample_labelled_documents`,
    and the model is fitted on that sample. ``metadata`` lists additional feature columns: numeric values
    are bucketed by magnitude, and all others, including null, are treated as categorical. The model scores
    every document 1 if there are no negative examples, and 0 if there are only negative ones.
    """
    inputs = ["text", _hash_metadata(documents, metadata).alias("metadata")]
    features_schema = "features array<int>, values array<float>"
    features_col = map_arrow_batches(
        partial(_extract_arrow_features, word_buckets),
        features_schema,
        to_utf8_bytes(),
        "metadata",
    )
    sample = sample_labelled_documents(documents, labels, max_rows, inputs).select(
        "doc_id", "label", features_col.alias("row")
    )
    fm = _fit_factorisation_machine(
        sample.toArrow(),
        word_buckets + N_STATISTICS * RAMPS_PER_STATISTIC + METADATA_BUCKETS,
        rank,
        n_steps,
    )
    # Release the sample's memory, which the driver would otherwise hold during all later jobs.
    release_freed_memory()
    return QualityModel(fm, tuple(metadata), word_buckets)


def score_quality(
    documents: DataFrame, model: QualityModel, name: str = "score"
) -> DataFrame:
    """Add column ``name`` with the probability that the full text is high quality. Requires no shuffle.

    Every row is scored. A null or empty text is scored from its metadata and its all-zero text statistics.
    """
    inputs = to_utf8_bytes(), _hash_metadata(documents, model.metadata)
    return documents.withColumn(
        name,
        map_arrow_batches(
            partial(_predict_scores, model.machine, model.word_buckets),
            "double",
            *inputs,
        ),
    )


def _fit_factorisation_machine(
    sample: pa.Table, n_features: int, rank: int, n_steps: int
) -> FactorisationMachine:
    """Fit on the sample in ``doc_id`` order, using zero-copy views so it is held in memory only once."""
    is_positive = sample["label"].to_numpy()
    if is_positive.all() or not is_positive.any():
        bias = MAX_LOG_ODDS if is_positive.all() else -MAX_LOG_ODDS
        return FactorisationMachine(
            bias, np.zeros(n_features), np.zeros((rank, n_features))
        )

    def to_numpy_views(lists: pa.ListArray) -> list[np.ndarray]:
        return np.split(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy())[1:-1],
        )

    rows = [
        row
        for batch in sample["row"].chunks
        if len(batch)
        for row in zip(*map(to_numpy_views, batch.flatten()))
    ]
    order = pc.sort_indices(sample["doc_id"]).to_numpy()
    return FactorisationMachine.fit(
        [rows[i] for i in order], is_positive[order], n_features, rank, n_steps
    )


def _hash_metadata(documents: DataFrame, metadata: Sequence[str]) -> Column:
    """Hash each metadata column to one feature index within that column's bucket range."""
    buckets_per_column = METADATA_BUCKETS // max(len(metadata), 1)

    def hash_column(index: int, name: str) -> Column:
        value = F.col(name)
        if isinstance(documents.schema[name].dataType, NumericType):
            number = value.cast("double")
            value = F.signum(number) * F.floor(F.log2(1 + F.abs(number)))
        return index * buckets_per_column + F.pmod(
            F.xxhash64(value), F.lit(buckets_per_column)
        )

    return F.array(
        *(hash_column(index, name) for index, name in enumerate(metadata))
    ).cast("array<long>")


def _predict_scores(
    fm: FactorisationMachine, word_buckets: int, texts: pa.Array, metadata: pa.Array
) -> pa.Array:
    log_odds = [
        fm.log_odds(_extract_features(texts[rows], metadata[rows], word_buckets))
        for rows in chunks(texts)
    ]
    return pa.array(sigmoid(np.concatenate(log_odds)))


def _extract_arrow_features(
    word_buckets: int, texts: pa.Array, metadata: pa.Array
) -> pa.Array:
    def to_arrow(rows: SparseRows) -> pa.Array:
        features = rows.features.astype(np.int32)
        values = rows.values.astype(np.float32)
        return to_struct_array(
            features=to_list_array(features, rows.lengths),
            values=to_list_array(values, rows.lengths),
        )

    return pa.concat_arrays(
        [
            to_arrow(_extract_features(texts[rows], metadata[rows], word_buckets))
            for rows in chunks(texts)
        ]
    )


def _extract_features(
    texts: pa.Array, metadata: pa.ListArray, word_buckets: int
) -> SparseRows:
    """Build sparse feature vectors: hashed words with unit L2 norm, then ramp-encoded statistics, then metadata."""
    raw_texts = texts.to_pylist()
    words = WordSpans.of(raw_texts, lower=True)
    hashes = words.hashes()
    word_rows, buckets, counts = _count_pairs(
        words.text_numbers, hashes % np.uint64(word_buckets)
    )

    max_word_repeats = np.zeros(len(raw_texts), np.int64)
    np.maximum.at(max_word_repeats, word_rows, counts - 1)
    statistics = _compute_text_statistics(raw_texts, words, hashes, max_word_repeats)
    ramps = np.clip(
        statistics[:, :, None] * RAMPS_PER_STATISTIC - np.arange(RAMPS_PER_STATISTIC),
        0,
        1,
    ).reshape(len(raw_texts), -1)
    ramp_rows, ramp_cols = ramps.nonzero()

    categories = metadata.flatten().to_numpy()
    rows = np.concatenate(
        [
            word_rows,
            ramp_rows,
            lengths_to_segment_ids(metadata.value_lengths().to_numpy()),
        ]
    )
    features = np.concatenate(
        [buckets, word_buckets + ramp_cols, word_buckets + ramps.shape[1] + categories]
    )
    word_values = np.sqrt(counts / words.counts[word_rows])
    values = np.concatenate(
        [word_values, ramps[ramp_rows, ramp_cols], np.ones(len(categories))]
    )
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        features[order], values[order], np.bincount(rows, minlength=len(raw_texts))
    )


def _count_pairs(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, low 32 bits of value) pairs and their counts."""
    pairs = np.sort(rows << 32 | values.astype(np.uint32))
    starts, counts = find_runs(pairs)
    return pairs[starts] >> 32, pairs[starts] & 0xFFFFFFFF, counts


def _compute_text_statistics(
    texts: list[bytes],
    words: WordSpans,
    hashes: np.ndarray,
    max_word_repeats: np.ndarray,
) -> np.ndarray:
    """Compute ``N_STATISTICS`` length, repetition and character statistics per text, each in [0, 1]."""
    rows = words.text_numbers
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.array([len(text) for text in texts])
    lines = WordSpans.of(texts, separators=b"\n")

    def count_duplicates(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        distinct_rows, _, counts = _count_pairs(rows, values)
        return np.bincount(distinct_rows, counts - 1, len(texts))

    bigram_starts = np.flatnonzero(rows[1:] == rows[:-1])
    first = hashes[bigram_starts]
    second = hashes[bigram_starts + 1]
    first_bytes = np.frombuffer(words.data, np.uint8)[words.starts]
    starts_with_punctuation = np.isin(first_bytes, list(string.punctuation.encode()))
    word_stat_counts = [
        max_word_repeats,
        count_duplicates(rows[bigram_starts], mix64(first) + second),
        np.bincount(rows[bigram_starts][first == second], minlength=len(texts)),
        np.bincount(rows[starts_with_punctuation], minlength=len(texts)),
    ]
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    char_class_counts = [
        byte_counts[:, list(char_class.encode())].sum(axis=1)
        for char_class in CHARACTER_CLASSES
    ]
    ratios = [
        *(count / n_words for count in word_stat_counts),
        *(
            count / np.maximum(n_bytes, 1)
            for count in (*char_class_counts, byte_counts[:, 128:].sum(axis=1))
        ),
        count_duplicates(lines.text_numbers, lines.hashes())
        / np.maximum(lines.counts, 1),
    ]
    mean_word_length = sum_segments(words.ends - words.starts, words.bounds) / n_words
    length_stats = [np.log2(1 + words.counts) / 16, np.log2(1 + mean_word_length) / 6]
    return np.minimum(np.column_stack([*length_stats, *np.sqrt(ratios)]), 1)
