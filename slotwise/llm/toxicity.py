"""Toxicity scoring with a subsequence-kernel support vector machine (SVM).

The SVM compares words by their shared subsequences, so it still detects insults with inserted or
deleted letters. Symbols and digits inside a word are ignored, and space-separated letters are also
joined into a word. A text is scored by the margins of its most toxic words, regardless of position.
"""

from __future__ import annotations

import random
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from slotwise.llm.arrays import to_list_array, concat_ranges, find_runs, sigmoid
from slotwise.llm.documents import sample_labelled_documents
from slotwise.llm.string_kernel import (
    FEATURE_BITS,
    KernelMachine,
    iter_subsequence_hashes,
)
from slotwise.llm.words import chunks, map_arrow_batches, sanitize_text

# A text's raw score is a p-norm of its top word scores. A high power lets one clear insult outweigh three weak matches.
WORST_WORDS, POOLING_POWER = 3, 3
# Words with a margin below this do not contribute to a text's score.
NON_TOXIC_MARGIN = -0.5
MIN_SPACED_LETTERS = 4
# Longer runs of letters, as in scripts without spaces, are split into overlapping windows of this length.
MAX_WORD_LENGTH = 24
CHUNK_BYTES = 12 << 20

MISCLASSIFICATION_COST = 10.0
MINING_PASSES = 3
CLEAN_WORDS_PER_PASS = 2500
# A subsequence is flagged if its odds ratio exceeds this, after smoothing with PRIOR_TEXT_COUNT texts at the base rate.
TOXIC_ODDS_THRESHOLD = 5.0
PRIOR_TEXT_COUNT = 5.0
MAX_LOG_ODDS = 40.0


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM (``machine``) and its calibration. A text's log-odds are ``intercept + slope * raw_score``."""

    machine: KernelMachine | None
    slope: float
    intercept: float


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 10_000,
    n_landmarks: int = 768,
) -> ToxicityModel:
    """Train a model on sentences or longer texts from ``labels`` (``doc_id``; ``label`` 1 for toxic, 0 for clean).

    The model is fitted on at most ``max_rows`` full texts from :func:`sample_labelled_documents`, with the
    kernel approximated on ``n_landmarks`` words. Labels apply to whole texts, not words, so the positive
    examples are the highest-scoring words of each toxic text, and the negatives are mined from clean texts
    (hard negative mining). The model scores every text 0 if there are no toxic examples, and 1 if there are
    only toxic ones. If no word separates the classes, it predicts the fraction of toxic examples.
    """
    sample = (
        sample_labelled_documents(documents, labels, max_rows)
        .select(sanitize_text().alias("text"), "label")
        .distinct()
    )
    table = sample.toArrow().sort_by([("text", "ascending"), ("label", "ascending")])
    return _fit_toxicity_model(
        table["text"].combine_chunks(), table["label"].to_numpy() == 1, n_landmarks
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, name: str = "score"
) -> DataFrame:
    """Add a column ``name`` with the probability that the whole text is toxic, without a shuffle.

    Every row is scored. Null or empty texts get the model's minimum score.
    """
    return documents.withColumn(
        name,
        map_arrow_batches(partial(_predict_scores, model), "double", sanitize_text()),
    )


def _predict_scores(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    return pa.array(
        sigmoid(
            model.intercept + model.slope * _compute_raw_scores(model.machine, texts)
        )
    )


def _compute_raw_scores(svm: KernelMachine | None, texts: pa.Array) -> np.ndarray:
    """Pool each text's top word margins in excess of ``NON_TOXIC_MARGIN``, scoring distinct tokens once per chunk."""
    pooled_scores = np.zeros(len(texts))
    for rows in chunks(texts, CHUNK_BYTES) if svm else ():
        text_ids, token_ids, tokens = _tokenize(texts[rows])
        source_token_ids, words = _extract_candidate_words(tokens)
        margins = svm.margins(words.dictionary, NON_TOXIC_MARGIN)[
            words.indices.to_numpy()
        ]
        token_scores = np.zeros(len(tokens))
        np.maximum.at(
            token_scores, source_token_ids, np.minimum(margins, 1) - NON_TOXIC_MARGIN
        )
        text_ids, token_ids = _select_most_toxic_words(
            text_ids, token_ids, token_scores
        )
        pooled_scores[rows] = np.bincount(
            text_ids, token_scores[token_ids] ** POOLING_POWER, rows.stop - rows.start
        )
    return pooled_scores ** (1 / POOLING_POWER)


def _select_most_toxic_words(
    text_ids: np.ndarray, word_ids: np.ndarray, word_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter (text, word) pairs to the top ``WORST_WORDS`` per text, considering only positive scores."""
    is_positive = (word_scores > 0)[word_ids]
    text_ids = text_ids[is_positive]
    word_ids = word_ids[is_positive]
    order = np.lexsort((-word_scores[word_ids], text_ids))
    top_indices = order[concat_ranges(0, find_runs(text_ids[order])[1]) < WORST_WORDS]
    return text_ids[top_indices], word_ids[top_indices]


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split on whitespace and return each token's text index and vocabulary index, along with the vocabulary."""
    split = pc.utf8_split_whitespace(texts)
    encoded = split.flatten().dictionary_encode()
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), split.value_lengths().to_numpy()
    )
    token_ids = encoded.indices.to_numpy()
    tokens = encoded.dictionary

    is_letter = pc.match_substring_regex(tokens, r"^\pL\PL?$").to_numpy(
        zero_copy_only=False
    )
    letter_positions = np.flatnonzero(is_letter[token_ids])
    starts, lengths = find_runs(
        letter_positions - np.arange(len(letter_positions)), text_ids[letter_positions]
    )
    starts = letter_positions[starts[lengths >= MIN_SPACED_LETTERS]]
    lengths = lengths[lengths >= MIN_SPACED_LETTERS]
    joined_tokens = pc.binary_join(
        to_list_array(tokens.take(token_ids[concat_ranges(starts, lengths)]), lengths),
        pa.scalar("", tokens.type),
    )
    joined_ids = np.arange(len(tokens), len(tokens) + len(starts), dtype=np.int32)
    return (
        np.append(text_ids, text_ids[starts]),
        np.append(token_ids, joined_ids),
        pa.concat_arrays([tokens, joined_tokens]),
    )


def _extract_candidate_words(tokens: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return source token indices and lowercase words: each token's concatenated letters and each run of letters."""
    lowered = pc.utf8_lower(pc.ascii_trim(tokens, ".,;:!?'\"()"))
    is_alpha = pc.utf8_is_alpha(lowered).to_numpy(zero_copy_only=False)
    alpha_ids = np.flatnonzero(is_alpha)
    mixed_ids = np.flatnonzero(~is_alpha)
    letter_runs = pc.split_pattern_regex(lowered.take(mixed_ids), r"\PL+")
    source_token_ids = np.concatenate(
        [
            alpha_ids,
            mixed_ids,
            np.repeat(mixed_ids, letter_runs.value_lengths().to_numpy()),
        ]
    )
    joined = pc.binary_join(letter_runs, pa.scalar("", tokens.type))
    words = pa.concat_arrays([lowered.take(alpha_ids), joined, letter_runs.flatten()])

    is_long = pc.utf8_length(words).to_numpy() > MAX_WORD_LENGTH
    stride = MAX_WORD_LENGTH // 2
    windows = [
        [
            word[start : start + MAX_WORD_LENGTH]
            for start in range(0, len(word) - stride, stride)
        ]
        for word in words.filter(is_long).to_pylist()
    ]
    windows = pa.array(windows, pa.list_(words.type))
    source_token_ids = np.append(
        source_token_ids[~is_long],
        np.repeat(source_token_ids[is_long], windows.value_lengths().to_numpy()),
    )
    return (
        source_token_ids,
        pa.concat_arrays(
            [words.filter(~is_long), windows.flatten()]
        ).dictionary_encode(),
    )


def _fit_toxicity_model(
    texts: pa.Array, is_toxic: np.ndarray, n_landmarks: int
) -> ToxicityModel:
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(
            None, 0.0, MAX_LOG_ODDS if is_toxic.any() else -MAX_LOG_ODDS
        )
    text_ids, word_ids, words = _get_distinct_text_word_pairs(texts)
    in_toxic = is_toxic[text_ids]
    n_toxic, n_clean = (
        np.bincount(word_ids[mask], minlength=len(words))
        for mask in (in_toxic, ~in_toxic)
    )
    _, positive_ids = _select_most_toxic_words(
        text_ids[in_toxic],
        word_ids[in_toxic],
        _score_toxic_subsequences(words, n_toxic, n_clean, is_toxic.mean()),
    )
    if not len(positive_ids):
        return ToxicityModel(
            None, 0.0, float(np.log(is_toxic.sum() / (~is_toxic).sum()))
        )
    svm = _fit_kernel_machine(
        words, np.bincount(positive_ids, minlength=len(words)), n_clean, n_landmarks
    )
    return ToxicityModel(
        svm, *_fit_platt_scaling(_compute_raw_scores(svm, texts), is_toxic)
    )


def _get_distinct_text_word_pairs(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the distinct (text, word) pairs as two index arrays, along with the vocabulary."""
    pairs, vocabularies = [], []
    for rows in chunks(texts):
        text_ids, token_ids, tokens = _tokenize(texts[rows])
        source_token_ids, words = _extract_candidate_words(tokens)
        words_by_token = to_list_array(
            words.indices.take(np.argsort(source_token_ids, kind="stable")),
            np.bincount(source_token_ids),
        )
        word_lists = words_by_token.take(token_ids)
        keys = (
            np.repeat(text_ids, word_lists.value_lengths().to_numpy()).astype(np.int64)
            << 32
            | word_lists.flatten().to_numpy()
        )
        keys.sort()
        keys = (
            keys[find_runs(keys)[0]] + (rows.start << 32) + sum(map(len, vocabularies))
        )
        pairs.append(np.array([keys >> 32, keys & 0xFFFFFFFF], np.int32))
        vocabularies.append(words.dictionary)
    text_ids, word_ids = np.concatenate(pairs, axis=1)
    words = pa.concat_arrays(vocabularies).dictionary_encode()
    return text_ids, words.indices.to_numpy()[word_ids], words.dictionary


def _score_toxic_subsequences(
    words: pa.Array, n_toxic: np.ndarray, n_clean: np.ndarray, toxic_fraction: float
) -> np.ndarray:
    """Give a positive score to words with a flagged subsequence, so rare variants of a stem share their counts."""
    # By chance, common words occur in toxic texts at the per-text toxic rate, and rare words at the per-word rate.
    base_rate = max(toxic_fraction, n_toxic.sum() / (n_toxic.sum() + n_clean.sum() + 1))

    def log_odds_ratio(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        return np.log(
            (toxic / np.float32(base_rate) + PRIOR_TEXT_COUNT)
            / (clean / np.float32(1 - base_rate) + PRIOR_TEXT_COUNT)
        )

    totals = np.zeros((2, 1 << FEATURE_BITS), np.float32)
    for total, counts in zip(totals, (n_toxic, n_clean)):
        nonzero_counts = counts[counts > 0].astype(np.float32)
        for indices, hashes, _ in iter_subsequence_hashes(words.filter(counts > 0)):
            np.add.at(
                total, hashes.ravel(), np.tile(nonzero_counts[indices], len(hashes))
            )
    seen_features = np.flatnonzero(totals[0])
    observed = totals[:, seen_features]
    expected = np.outer([base_rate, 1 - base_rate], observed.sum(axis=0))
    # By the Chernoff bound, about one word across all toxic texts passes this significance threshold by chance.
    log_likelihood_ratio = (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    is_significant = log_likelihood_ratio > np.log(1 + np.count_nonzero(n_toxic))
    feature_scores = np.zeros(1 << FEATURE_BITS, np.float32)
    feature_scores[seen_features] = log_odds_ratio(*observed) * is_significant

    word_scores = log_odds_ratio(n_toxic, n_clean)
    candidate_ids = np.flatnonzero(word_scores > 0)
    max_feature_scores = np.zeros(len(words))
    for indices, hashes, _ in iter_subsequence_hashes(words.take(candidate_ids)):
        max_feature_scores[candidate_ids[indices]] = feature_scores.take(hashes).max(
            axis=0
        )
    return np.where(
        max_feature_scores > np.log(TOXIC_ODDS_THRESHOLD),
        max_feature_scores + word_scores,
        0,
    )


def _fit_kernel_machine(
    words: pa.Array, n_positive: np.ndarray, n_clean: np.ndarray, n_landmarks: int
) -> KernelMachine:
    """Fit the SVM starting from the most frequent clean words, adding hard negatives on each later pass."""

    def select_top_indices(scores: np.ndarray, n: int) -> np.ndarray:
        top_indices = np.argsort(-scores, kind="stable")[:n]
        return top_indices[scores[top_indices] > 0]

    positive_ids = select_top_indices(n_positive, len(words))
    variants = [
        variant
        for word_id in positive_ids
        for variant in _generate_misspellings(
            words[word_id].as_py(), n_positive[word_id] // 2
        )
    ]
    misspellings = pa.array(variants, words.type)
    positive_costs = np.append(
        np.sqrt(n_positive[positive_ids]), np.ones(len(misspellings))
    )
    sampled_misspellings = misspellings.take(
        np.arange(0, len(misspellings), 1 + 3 * len(misspellings) // n_landmarks)
    )

    negative_ids = select_top_indices(n_clean, CLEAN_WORDS_PER_PASS)
    svm = None
    for _ in range(MINING_PASSES):
        if svm:
            hardness = (
                svm.margins(words, NON_TOXIC_MARGIN - 0.25) - (NON_TOXIC_MARGIN - 0.25)
            ) * np.sqrt(n_clean)
            hardness[negative_ids] = 0
            hard_negative_ids = select_top_indices(hardness, CLEAN_WORDS_PER_PASS)
            negative_ids = np.concatenate(
                [
                    negative_ids[:-CLEAN_WORDS_PER_PASS],
                    hard_negative_ids,
                    negative_ids[-CLEAN_WORDS_PER_PASS:],
                ]
            )
        landmarks = pa.concat_arrays(
            [
                words.take(positive_ids[: n_landmarks // 3]),
                sampled_misspellings,
                words.take(negative_ids),
            ]
        )
        examples = pa.concat_arrays(
            [words.take(positive_ids), misspellings, words.take(negative_ids)]
        )
        labels = np.repeat([1.0, -1.0], [len(positive_costs), len(negative_ids)])
        costs = MISCLASSIFICATION_COST * np.append(
            positive_costs, np.sqrt(n_clean[negative_ids])
        )
        svm = KernelMachine.fit(examples, labels, costs, landmarks[:n_landmarks])
    return svm


def _generate_misspellings(word: str, n: int) -> list[str]:
    """Return up to ``n`` variants with a letter inserted or (for long words) deleted, to train on gapped matches."""
    rng = random.Random(word)
    variants = [
        word[:pos] + rng.choice(string.ascii_lowercase) + word[pos:]
        for pos in 2 * [*range(len(word) + 1)]
    ]
    variants += [
        word[:pos] + word[pos + 1 :] for pos in range(1, len(word) - 1) if len(word) > 6
    ]
    return rng.sample(variants, min(n, len(variants)))


def _fit_platt_scaling(
    raw_scores: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Return the Platt scaling slope and intercept. Label smoothing keeps them finite if the classes are separable."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    design = np.column_stack([raw_scores, np.ones(len(raw_scores))])
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = sigmoid(design @ coefficients)
        hessian = design.T @ (design * (fitted * (1 - fitted))[:, None])
        coefficients -= np.linalg.solve(
            hessian + 1e-3 * np.eye(2), design.T @ (fitted - targets)
        )
    return float(coefficients[0]), float(coefficients[1])
