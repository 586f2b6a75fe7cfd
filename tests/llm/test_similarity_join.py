import random
from fractions import Fraction

import numpy as np
import pytest

from slotwise.llm import census, partenum, set_tiles
from slotwise.llm import similarity_join as join
from slotwise.llm.similarity_join import drop_near_duplicates, similarity_join
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
    tokenize,
)


def brute_force(rows, width=5, threshold=Fraction(4, 5)):
    """Return each row's shingle set, directly linked rows and connected component."""
    texts = [tokenize(text, lower=True) for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1)) if w}
        for w in texts
    ]
    links = [set() for _ in rows]
    for i, a in enumerate(shingle_sets):
        for j, b in enumerate(shingle_sets[:i]):
            if (overlap := len(a & b)) and overlap >= threshold * (
                len(a) + len(b) - overlap
            ):
                links[i].add(j)
                links[j].add(i)
    components = [{i} for i in range(len(rows))]
    for i, neighbours in enumerate(links):
        merged = components[i].union(*(components[j] for j in neighbours))
        for j in merged:
            components[j] = merged
    return shingle_sets, links, components


def expected_join(rows, **options):
    def get_min_doc_id(component):
        return min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )

    return [
        (row[0], len(s), get_min_doc_id(c), len(n))
        for row, s, n, c in zip(rows, *brute_force(rows, **options))
    ]


def make_near_duplicate_clusters():
    """Build edited, truncated and shifted copies above and below the similarity threshold.

    The rows also include one large cluster and documents that share boilerplate.
    """
    rng, texts = random.Random(1), []

    def mutate(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"new{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        ]

    for length in (3, 6, 9, 14, 24, 37, 68, 135, 300):
        words = generate_words(rng, length)
        texts += [
            words,
            [word.upper() for word in words],
            mutate(words, 1),
            mutate(words, length // 40),
        ]
        texts += [
            words[: round((length - 4) * similarity) + 4]
            for similarity in (0.79, 0.8, 0.81, 0.64)
        ]
    shift_base = generate_words(rng, 200)
    cluster_base = generate_words(rng, 120)
    boilerplate = generate_words(rng, 60)
    texts += [shift_base[start : start + 100] for start in range(0, 100, 8)]
    texts += [mutate(cluster_base, rng.choice([0, 1, 1, 2, 3])) for _ in range(150)]
    texts += [boilerplate + generate_words(rng, rng.randint(2, 40)) for _ in range(40)]
    rng.shuffle(texts)
    return [
        *enumerate(map(" ".join, texts)),
        (None, " ".join(cluster_base)),
        *make_edge_case_rows(),
    ]


@pytest.fixture
def small_tiles(monkeypatch):
    """Lower the limits so the large cluster spans several tiles and its signatures count as common."""
    for module in (join, set_tiles):
        monkeypatch.setattr(module, "TILE_WEIGHT", 16 * set_tiles.MIN_SET_WEIGHT)
    monkeypatch.setattr(join, "SCOUTS_PER_CLUSTER", 6)
    monkeypatch.setattr(partenum, "COMMON", 8)


def test_components_and_links_match_brute_force(spark, small_tiles):
    rows = make_near_duplicate_clusters()
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "set_id", "first", "n_links", "text_hash"
    )
    assert_same_rows(similarity_join(docs_df), expected_join(rows))


def test_supports_custom_shingle_width_and_threshold(spark):
    rows = make_near_duplicate_clusters()[:120]
    joined_df = similarity_join(make_df(spark, rows), width=2, threshold=0.35)
    assert_same_rows(joined_df, expected_join(rows, width=2, threshold=Fraction(7, 20)))


def test_drop_near_duplicates_keeps_one_row_per_component(spark, small_tiles):
    rows = make_near_duplicate_clusters()
    _, _, components = brute_force(rows)
    representatives = {
        min(group, key=lambda i: (rows[i][0] is None, rows[i][0] or 0, i))
        for group in components
    }
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, rows), "verdict", "text_hash")
    )
    assert_same_rows(
        deduped_df,
        [(*rows[i], "verdict", "text_hash", "odd. name") for i in representatives],
    )


def test_large_corpus_plan_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(census, "MOST_DIRECT_BUCKETS", 1)
    monkeypatch.setattr("slotwise.llm.documents.BROADCAST_BYTES", -1)
    rows = make_near_duplicate_clusters()[::2]
    assert_same_rows(similarity_join(make_df(spark, rows)), expected_join(rows))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(similarity_join(make_df(spark, []))) == []


def test_signature_pruning_keeps_pairs_at_threshold_and_drops_unrelated_sets():
    rng, sets = np.random.default_rng(2), []
    for n_different in [*range(1, 60), 102, 103, 128, 205, 256]:
        for only_in_first in {0, n_different // 2}:
            union = rng.integers(0, 2**64, 5 * n_different, np.uint64)
            sets += [
                union[: len(union) - (n_different - only_in_first)],
                union[only_in_first:],
            ]
    n_paired = len(sets)
    sets += [rng.integers(0, 2**64, size, np.uint64) for size in range(20, 500)]
    shingles = partenum.ShingleSets(
        np.concatenate(sets), np.array(list(map(len, sets)))
    )

    candidates = partenum._prune_common_signatures(
        partenum._filter_shared_signatures(
            partenum.compute_signatures(shingles, Fraction(4, 5))
        )
    )
    signatures = dict(
        zip(
            candidates["set_id"].to_pylist(),
            map(set, candidates["signatures"].to_pylist()),
        )
    )
    paired_ids = shingles.ids()[:n_paired].tolist()
    assert set(signatures) == set(paired_ids)
    assert all(
        signatures[left] & signatures[right]
        for left, right in zip(paired_ids[::2], paired_ids[1::2])
    )
