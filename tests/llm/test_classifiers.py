"""Classifier tests. All texts are synthetic, including the insults and their obfuscated variants."""

import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from slotwise.llm import quality, string_kernel
from slotwise.llm.arrays import sigmoid
from slotwise.llm.documents import sample_labelled_documents
from slotwise.llm.factorisation import FactorisationMachine, SparseRows
from slotwise.llm.quality import score_quality, train_quality_model
from slotwise.llm.string_kernel import KernelMachine, SpectrumVectors
from slotwise.llm.toxicity import score_toxicity, train_toxicity_model
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    SYLLABLES,
    make_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, label int"
INSULTS = ["nitwit", "blockhead", "dunce", "lummox"]
CLASSIFIERS = [
    (train_quality_model, score_quality),
    (train_toxicity_model, score_toxicity),
]


def test_sample_is_bounded_and_has_one_row_per_labelled_id(spark):
    documents = make_df(
        spark,
        [(1, "a"), (1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")],
    )
    labels = make_df(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (5, 1), (None, 1)],
        LABEL_SCHEMA,
    )
    assert_same_rows(
        sample_labelled_documents(documents, labels, 10), [(1, 1, "b"), (2, 0, None)]
    )
    assert sample_labelled_documents(documents, labels, 1).count() == 1


def test_factorisation_machine_matches_pairwise_reference_and_numerical_gradient():
    rng = np.random.default_rng(11)
    parameters = rng.normal(size=1 + 4 * 6)
    labels = np.array([1, 0, 1])
    rows = SparseRows(
        np.array([0, 2, 3, 5, 1, 2]), rng.normal(size=6), np.array([4, 0, 2])
    )

    def reference_log_odds(flat_params):
        model = FactorisationMachine.from_flat(flat_params, 6)
        for entries in (range(4), (), range(4, 6)):
            row = [(rows.features[entry], rows.values[entry]) for entry in entries]
            interactions = sum(
                left @ right
                for left, right in combinations(
                    [model.factors[:, i] * x for i, x in row], 2
                )
            )
            yield model.bias + sum(model.weights[i] * x for i, x in row) + interactions

    def loss(flat_params):
        return -np.log(
            sigmoid(np.array(list(reference_log_odds(flat_params))) * (2 * labels - 1))
        ).mean()

    model = FactorisationMachine.from_flat(parameters, 6)
    assert model.log_odds(rows) == pytest.approx(list(reference_log_odds(parameters)))
    numerical_gradient = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    assert model.gradient(rows, labels) == pytest.approx(numerical_gradient, abs=1e-6)


def test_quality_model_learns_repetition_and_language_mismatch(spark):
    rng, rows, labels = random.Random(12), [], []
    for doc_id in range(600):
        actual_lang, declared_lang, is_repetitive = (
            rng.choice("ab"),
            rng.choice("ab"),
            doc_id % 5 == 0,
        )
        words = generate_words(
            rng,
            rng.randint(30, 90),
            SYLLABLES[:4] if actual_lang == "a" else SYLLABLES[4:8],
        )
        rows.append(
            (
                doc_id,
                " ".join(
                    word for word in words for _ in range(4 if is_repetitive else 1)
                ),
                declared_lang,
            )
        )
        labels.append((doc_id, int(actual_lang == declared_lang and not is_repetitive)))
    edge_cases = [(*row, None) for row in make_edge_case_rows()]
    documents = with_conflicting_columns(
        make_df(spark, rows + edge_cases, "doc_id long, text string, lang string"),
        "label",
        "score",
        "row",
    )
    training_labels = make_df(
        spark, labels[:450] + [(doc_id, 0) for doc_id, *_ in edge_cases], LABEL_SCHEMA
    )

    scored = score_quality(
        documents,
        train_quality_model(documents, training_labels, ["lang"], word_buckets=1024),
    ).collect()
    assert len(scored) == len(rows + edge_cases) and all(
        0 <= row.score <= 1 and row.label == "label" for row in scored
    )
    predicted = {row.doc_id: row.score >= 0.5 for row in scored}
    assert (
        np.mean([predicted[doc_id] == label for doc_id, label in labels[450:]]) > 0.95
    )


def test_quality_training_holds_one_copy_of_sample_and_releases_memory(
    spark, monkeypatch
):
    rng = random.Random(13)
    texts = [
        (doc_id, " ".join(map(str, rng.sample(range(100_000), 500))))
        for doc_id in range(3_000)
    ]
    documents = make_df(spark, texts)
    labels = make_df(spark, [(doc_id, doc_id % 2) for doc_id, _ in texts], LABEL_SCHEMA)
    to_arrow = type(documents).toArrow
    sample_bytes = []
    bytes_at_release = []

    def to_arrow_and_reset_peak(df):
        table = to_arrow(df)
        sample_bytes.append(table.nbytes)
        tracemalloc.reset_peak()
        return table

    monkeypatch.setattr(type(documents), "toArrow", to_arrow_and_reset_peak)
    monkeypatch.setattr(
        quality,
        "release_freed_memory",
        lambda: bytes_at_release.append(tracemalloc.get_traced_memory()[0]),
        False,
    )
    tracemalloc.start()
    try:
        train_quality_model(documents, labels, word_buckets=4096, rank=2, n_steps=3)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.6 * sum(sample_bytes)
    assert len(bytes_at_release) == 1 and bytes_at_release[0] < 0.5 * sum(sample_bytes)


def reference_kernel(left, right):
    def spectrum(word):
        letters = [None, *word.encode(), None]
        weights = Counter()
        for length in string_kernel.SUBSEQUENCE_LENGTHS:
            for indices in combinations(range(len(letters)), length):
                if (
                    n_skips := indices[-1] - indices[0] + 1 - length
                ) <= string_kernel.MAX_SKIPS:
                    weights[tuple(letters[index] for index in indices)] += (
                        string_kernel.DECAY**n_skips
                    )
        return weights

    a, b = spectrum(left), spectrum(right)
    return sum(a[key] * b[key] for key in a) / (
        np.linalg.norm([*a.values()]) * np.linalg.norm([*b.values()]) or 1
    )


def test_kernel_and_margins_match_brute_force(monkeypatch):
    monkeypatch.setattr(string_kernel, "FEW_LANDMARKS", 1)
    words = [
        *INSULTS,
        "nitxwit",
        "nit",
        "wit",
        "dance",
        "aaaaaa",
        "nitwitnitwit",
        "né",
        "a",
        "",
    ]
    expected = np.array(
        [[reference_kernel(word, landmark) for landmark in words[:8]] for word in words]
    )
    assert SpectrumVectors.of(pa.array(words)).kernel(
        SpectrumVectors.of(pa.array(words[:8]))
    ) == pytest.approx(expected, abs=1e-5)

    signs = np.where(np.arange(len(words)) < 5, 1.0, -1.0)
    model = KernelMachine.fit(
        pa.array(words[:9]), signs[:9], np.full(9, 100.0), pa.array(words[:8])
    )
    margins = model.margins(pa.array(words), floor=-0.9)
    assert margins == pytest.approx(
        np.maximum(model.bias + expected @ model.coefficients, -0.9), abs=1e-4
    )
    assert (margins[:9] * signs[:9] >= 0.9).all()


def test_toxicity_model_detects_insults_when_obfuscated_or_at_end_of_long_text(spark):
    rng, sentences = random.Random(13), []
    for doc_id in range(800):
        words = generate_words(rng, rng.randint(5, 15)) + rng.sample(
            ["block", "head", "dance", "with", "once", "unit"], 2
        )
        words += [rng.choice(INSULTS)] * (doc_id % 4 == 0)
        sentences.append((doc_id, " ".join(rng.sample(words, len(words))) + "."))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(800)] + [
        (doc_id, 0) for doc_id, _ in make_edge_case_rows()
    ]
    model = train_toxicity_model(
        make_df(spark, sentences + make_edge_case_rows()),
        make_df(spark, labels, LABEL_SCHEMA),
        n_landmarks=128,
    )

    toxic = [
        "you NITWIT!",
        "a nitxwit",
        "blockheaad",
        "blokhead",
        "lum*mox",
        "d.u.n.c.e",
        "such a d u n c e",
    ]
    toxic += ["hey,dunce", " ".join(generate_words(rng, 20_000)) + " lummox"]
    clean = [
        "dance with the head of the unit",
        "once a block",
        *(" ".join(generate_words(rng, 200)) for _ in range(20)),
    ]
    rows = [*enumerate(toxic + clean), *make_edge_case_rows()]
    scored = score_toxicity(
        with_conflicting_columns(make_df(spark, rows), "score", "label"), model
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert {row.doc_id for row in scored if row.score >= 0.5} == set(range(len(toxic)))


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
def test_single_class_or_empty_labels_give_constant_score(spark, train, score):
    documents = make_df(spark, [(1, "some words"), (2, None)])
    default_score = 1.0 if train is train_quality_model else 0.0
    for labels, expected_score in (
        ([], default_score),
        ([(1, 0)], 0.0),
        ([(1, 1), (2, 1)], 1.0),
    ):
        model = train(documents, make_df(spark, labels, LABEL_SCHEMA))
        assert (
            collect_rows(score(documents, model).select("score"))
            == [(expected_score,)] * 2
        )
    assert (
        collect_rows(
            score(
                make_df(spark, []),
                train(make_df(spark, []), make_df(spark, [(1, 1)], LABEL_SCHEMA)),
            )
        )
        == []
    )


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
def test_uninformative_texts_score_near_one_half(spark, train, score):
    documents = make_df(spark, [(1, ""), (2, None)])
    scored = score(
        documents, train(documents, make_df(spark, [(1, 0), (2, 1)], LABEL_SCHEMA))
    )
    assert [row.score for row in scored.collect()] == pytest.approx(
        [0.5, 0.5], abs=0.05
    )
