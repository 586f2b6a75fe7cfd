import random

import numpy as np
import pytest

from slotwise.llm import census
from slotwise.llm.repeated_passages import (
    RABIN_KARP_PARAMS,
    rabin_karp,
    remove_repeated_passages,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
    tokenize,
)


def brute_force(rows, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for passage in get_ngrams(tokenize(text)) if doc_id is not None else ():
            min_doc_ids[passage] = min(min_doc_ids.get(passage, doc_id), doc_id)
    for doc_id, text in rows:
        words = tokenize(text)
        passages = get_ngrams(words) if doc_id is not None else ()
        starts = [
            start
            for start, passage in enumerate(passages)
            if min_doc_ids[passage] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, [word for i, word in enumerate(words) if i not in removed], len(
            words
        ), len(removed)


@pytest.mark.parametrize("window", [1, 2, 7, 50])
def test_rabin_karp_matches_polynomial_rolling_hash(window):
    symbols, (modulus, base) = (
        np.random.default_rng(0).integers(0, 2**64, 80, np.uint64),
        RABIN_KARP_PARAMS[0],
    )
    expected_hashes, rolling_hash = [], 0
    for i, symbol in enumerate(symbols.tolist()):
        outgoing_symbol = int(symbols[i - window]) if i >= window else 0
        rolling_hash = (
            rolling_hash * base + symbol - outgoing_symbol * base**window
        ) % modulus
        expected_hashes.append(rolling_hash)
    assert (
        rabin_karp(symbols, window, modulus, base).tolist()
        == expected_hashes[window - 1 :]
    )


@pytest.mark.parametrize(
    "most_direct",
    [census.MOST_DIRECT_BUCKETS, 1],
    ids=["directly", "through districts"],
)
def test_removals_match_brute_force_when_tasks_and_buckets_overflow(
    spark, monkeypatch, most_direct
):
    monkeypatch.setattr(census, "MOST_DIRECT_BUCKETS", most_direct)
    monkeypatch.setattr(census, "RECORDS_AT_ONCE", 500)
    monkeypatch.setattr(census, "RECORDS_PER_BUCKET", 200)
    monkeypatch.setattr("slotwise.llm.repeated_passages.BYTES_PER_WORD", 150)
    rng = random.Random(3)
    passages = [generate_words(rng, length) for length in (49, 50, 51, 120)] + [
        ["again"] * 80
    ]
    texts = [
        [
            word
            for _ in range(3)
            for word in generate_words(rng, rng.choice([0, 1, 30]))
            + rng.choice(passages)
        ]
        for _ in range(60)
    ]
    rows = [
        *zip(rng.sample(range(-30, 30), 60), map(" ".join, texts)),
        (None, " ".join(texts[0])),
        *make_edge_case_rows(),
    ]
    rows.append((rows[1][0], " ".join(texts[2])))

    deduped_df = remove_repeated_passages(make_df(spark, rows)).select(
        "doc_id", "text", "n_words", "n_removed"
    )
    actual = [
        (doc_id, tokenize(text), *counts)
        for doc_id, text, *counts in collect_rows(deduped_df)
    ]
    assert_same_rows(actual, brute_force(rows, 50))


def test_removes_maximal_spans_and_preserves_whitespace_and_other_columns(spark):
    rows = [
        (1, "a b c d x y z"),
        (2, "k\ta b c d x y z\nm  x y z"),
        (3, "p q r p q r A B C"),
        (4, None),
    ]
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(make_df(spark, rows), "found", "cut", "n_words"),
        window=3,
    )
    passthrough = "found", "cut"
    assert_same_rows(
        deduped_df,
        [
            (1, "a b c d x y z", *passthrough, 7, "odd. name", 0, []),
            (
                2,
                "k\tm  ",
                *passthrough,
                12,
                "odd. name",
                10,
                [{"start": 1, "end": 8}, {"start": 9, "end": 12}],
            ),
            (3, "p q r p q r A B C", *passthrough, 9, "odd. name", 0, []),
            (4, None, *passthrough, 0, "odd. name", 0, []),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_passages(make_df(spark, []))) == []
