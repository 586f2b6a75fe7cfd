import random

import numpy as np
import pytest

from slotwise.llm.arrays import mix64
from slotwise.llm.decontamination import drop_contaminated, mark_contamination
from slotwise.llm.wu_manber import WuManber
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
    tokenize,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force(rows, items, window=10):
    def split_words(text):
        return tokenize(text, lower=True, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    patterns = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            patterns.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, patterns)):
            for start in range(len(words) - length + 1):
                if item_ids := patterns.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), sorted(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


@pytest.mark.parametrize("shortest", [1, 2, 3, 6])
def test_wu_manber_finds_all_occurrences_of_variable_length_patterns(shortest):
    rng = np.random.default_rng(shortest)
    text = mix64(rng.integers(3, size=2000))
    symbols = mix64(rng.integers(3, size=60))
    starts = np.arange(0, 48, 4)
    lengths = shortest + np.arange(12) % 3
    expected = [
        (offset, pattern)
        for pattern, (start, length) in enumerate(zip(starts, lengths))
        for offset in range(len(text))
        if text[offset : offset + length].tolist()
        == symbols[start : start + length].tolist()
    ]
    offsets, patterns = WuManber.of(symbols, starts, lengths).search(text)
    assert expected and sorted(zip(offsets.tolist(), patterns.tolist())) == sorted(
        expected
    )


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 500])
def test_contamination_hits_match_brute_force(spark, bytes_per_pass):
    rng = random.Random(4)
    long_item = generate_words(rng, 40)
    short_item = generate_words(rng, 10)
    items = [
        (2, " ".join(long_item)),
        (10, " ".join(long_item[5:20])),
        (3, " ".join(short_item)),
        (3, "Two-Words"),
        (4, "ONE"),
    ]
    items += [
        items[0],
        (5, None),
        (6, " ?! "),
        (None, "no id"),
        (7, "É"),
        (8, "la " * 12),
    ]
    texts = [
        long_item,
        long_item[3:12],
        long_item[8:18] + generate_words(rng, 5) + short_item,
        short_item[:5],
        short_item[5:],
        ["la"] * 600,
        ["two", "words"],
    ]
    rows = [
        *enumerate(", ".join(words).upper() for words in texts),
        *make_edge_case_rows(),
    ]

    documents = with_conflicting_columns(
        make_df(spark, rows), "found", "latest", "fields", "n_words"
    )
    marked = mark_contamination(
        documents, make_df(spark, items, ITEM_SCHEMA), bytes_per_pass=bytes_per_pass
    )
    assert marked.columns == [*documents.columns, "hit_words", "item_ids"]
    assert_same_rows(
        marked.select("doc_id", "n_words", "hit_words", "item_ids"),
        brute_force(rows, items),
    )


def test_multi_pass_matching_does_not_copy_corpus(spark):
    items = [(n, f"secret answer number {n}") for n in range(6)]
    rows = [(1, " and ".join(text for _, text in items)), (2, "clean")] * 2
    marked = mark_contamination(
        make_df(spark, rows), make_df(spark, items, ITEM_SCHEMA), bytes_per_pass=80
    )
    assert_same_rows(marked.drop("text"), brute_force(rows, items))
    assert "text" not in spark.read.parquet(*marked.inputFiles()).columns


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["few hits", "many hits"])
def test_drops_rows_matched_in_any_pass(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("slotwise.llm.documents.BROADCAST_BYTES", broadcast_bytes)
    items = [(n, f"secret answer number {n}") for n in range(6)]
    clean = [
        (0, "secret answer number"),
        (7, "clean"),
        (7, "clean"),
        (None, "no id"),
        (8, None),
    ]
    documents = with_conflicting_columns(
        make_df(spark, [*items, *items, (None, items[2][1]), *clean]),
        "earlier",
        "text_hash",
    )
    decontaminated = drop_contaminated(
        documents, make_df(spark, items, ITEM_SCHEMA), bytes_per_pass=80
    )
    assert decontaminated.columns == documents.columns
    assert_same_rows(
        decontaminated, [(*row, "earlier", "text_hash", "odd. name") for row in clean]
    )


def test_drops_only_contaminated_rows(spark):
    documents = with_conflicting_columns(
        make_df(
            spark, [(1, "a secret answer"), (2, "a secret"), (2, "a secret"), (3, None)]
        ),
        "row",
    )
    benchmark = make_df(spark, [(1, "Secret answer!")], ITEM_SCHEMA)
    assert_same_rows(
        drop_contaminated(documents, benchmark), documents.where("doc_id > 1")
    )
    assert_same_rows(
        drop_contaminated(documents, make_df(spark, [], ITEM_SCHEMA)), documents
    )
    assert collect_rows(drop_contaminated(make_df(spark, []), benchmark)) == []
