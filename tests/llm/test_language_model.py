import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from slotwise.llm import language_model
from slotwise.llm.hidden_markov import HiddenMarkovModel
from slotwise.llm.language_model import END, score_texts, train_language_model
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
    tokenize,
)

SEQUENCES = [[0, 2, 1, 3], [2], [3, 3, 0, 1, 2], [1, 0]]


def enumerate_state_paths(model, sequence):
    """Yield every hidden state path and its joint probability with ``sequence``."""
    for states in product(range(len(model.start)), repeat=len(sequence)):
        transition_probability = model.transition[states[:-1], states[1:]].prod()
        yield states, model.start[states[0]] * transition_probability * model.emission[
            sequence, states
        ].prod()


def generate_sentences(rng, n):
    """Generate ``n`` synthetic sentences, each with three word classes in a fixed order."""
    return " ".join(
        f"{word_class}{rng.randint(0, 9)}"
        for _ in range(n)
        for word_class in ("The", "noun", "verb")
    )


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(8)
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    likelihoods = [
        sum(p for _, p in enumerate_state_paths(model, sequence))
        for sequence in SEQUENCES
    ]
    counts = np.zeros((8, 3))
    for sequence, likelihood in zip(SEQUENCES, likelihoods):
        for states, probability in enumerate_state_paths(model, sequence):
            row_indices = [
                0,
                *(1 + state for state in states[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(counts, (row_indices, states * 2), probability / likelihood)

    symbols_and_lengths = np.concatenate(SEQUENCES), np.array(list(map(len, SEQUENCES)))
    assert model.log10_likelihoods(*symbols_and_lengths) == pytest.approx(
        np.log10(likelihoods)
    )
    assert model.expected_counts(
        *symbols_and_lengths, np.ones(4, bool)
    ) == pytest.approx(counts, rel=1e-4)


def test_scores_match_reference_forward_algorithm_on_exact_counts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "OWN_SYMBOLS", 20)
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 300)
    rng = random.Random(9)
    training_rows = [
        *((doc_id, " ".join(generate_words(rng, 50))) for doc_id in range(40)),
        *make_edge_case_rows(),
    ]
    rows = [
        *training_rows,
        (50, " ".join(generate_words(rng, 200))),
        (51, "never SEEN before"),
    ]
    model = train_language_model(make_df(spark, training_rows), n_states=3, n_passes=1)
    counts = Counter(
        token
        for _, text in training_rows
        for token in [*tokenize(text, lower=True), None]
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))

    def compute_expected_row(doc_id, text):
        tokens = [*tokenize(text, lower=True), None]
        unigram_score = sum(
            math.log10((counts[t] + 0.5) / (model.n_tokens + 0.5 * (len(counts) + 1)))
            for t in tokens
        )
        state_probs, score = model.states.start, 0.0
        for token, symbol in zip(
            tokens, [*model.lexicon.read([(text or "").encode()])[3], END]
        ):
            joint = (
                state_probs
                * model.states.emission[symbol]
                * (counts[token] + 0.5)
                / model.lexicon.weights[symbol]
            )
            state_probs = joint @ model.states.transition / joint.sum()
            score = score + math.log10(joint.sum())
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            score,
            unigram_score,
        )

    scored = score_texts(
        with_conflicting_columns(make_df(spark, rows), "row", "score", "word"), model
    )
    assert_same_rows(scored, [compute_expected_row(*row) for row in rows])

    # A symbol's weight exceeds its known words' smoothed counts by at most the 0.5 pseudocount for unseen words.
    known_words = [word for word in counts if word is not None]
    symbols = [*model.lexicon.read([" ".join(known_words).encode()])[3], END]
    known_weights = np.bincount(
        symbols, [counts[word] + 0.5 for word in [*known_words, None]]
    )
    assert set(model.lexicon.weights - known_weights) == {0, 0.5}


def test_training_passes_learn_word_order(spark, monkeypatch):
    monkeypatch.setattr(language_model, "WARM_UP_PIECES", 20)
    rng = random.Random(10)
    training_df = make_df(
        spark, [(doc_id, generate_sentences(rng, 20)) for doc_id in range(300)]
    )
    fluent_text = generate_sentences(rng, 50)
    holdout_df = make_df(
        spark, [(0, fluent_text), (1, " ".join(rng.sample(fluent_text.split(), 150)))]
    )
    (warm_up_only, _), (ordered, shuffled) = (
        sorted(
            score_texts(
                holdout_df, train_language_model(training_df, n_passes=n)
            ).collect()
        )
        for n in (0, 3)
    )
    assert ordered.score > warm_up_only.score
    assert ordered.score > ordered.unigram_score + 50 > shuffled.score + 100


def test_handles_empty_corpus(spark):
    model = train_language_model(make_df(spark, []), n_passes=1)
    assert collect_rows(score_texts(make_df(spark, [(1, "two words")]), model)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert collect_rows(score_texts(make_df(spark, []), model)) == []
