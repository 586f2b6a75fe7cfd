import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotwise.llm.bit_slices import BitSlicedIndex, pack_bitmap
from slotwise.llm.top_k import _choose_num_query_blocks, top_inner_products
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_df, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force(rows, queries, k):
    def quantize_valid(vectors):
        finite = [
            (i, v)
            for i, v in vectors
            if None not in (i, v) and None not in v and all(map(math.isfinite, v))
        ]
        return [(i, tuple(math.floor(1024 * x) for x in v)) for i, v in finite]

    for query_id, query in set(quantize_valid(queries)):
        ranking = sorted(
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in quantize_valid(rows)
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranking[:k], 1)
        )


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.integers(0, 10**6),
    st.sampled_from([1, 3, 1000, 2**62 - 1]),
    st.integers(1, 150),
    st.integers(1, 12),
)
def test_bit_sliced_index_returns_exact_top_k_rows_and_scores(
    seed, max_value, n_rows, k
):
    rng = np.random.default_rng(seed)
    weights, *values = rng.integers(
        -max_value, max_value, (n_rows + 1, 5), endpoint=True
    )
    eligible = rng.random(n_rows) < 0.9
    inner_products = np.array(values).astype(object) @ weights.astype(object)
    expected = sorted((-inner_products[row], row) for row in np.flatnonzero(eligible))[
        :k
    ]
    rows, scores = BitSlicedIndex.of(np.array(values)).top(
        weights, k, pack_bitmap(eligible)
    )
    assert sorted(zip((-score for score in scores), rows)) == expected


def test_rankings_across_multiple_blocks_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = list(enumerate(rng.normal(size=(120, 6)).round(1).tolist()))
    rows += [(200 + i, rows[0][1]) for i in range(60)] + [rows[20]] * 30
    rows += [
        (300, None),
        (301, [1.0, None]),
        (302, [math.nan]),
        (320, [math.inf]),
        (None, [9.0] * 6),
    ]
    rows += [(340, []), (360, [-0.0001, 5.0]), (-20, [1e3] * 9), (380, [0.0] * 6)]
    queries = [row for row in rows if row[0] is None or row[0] % 20 == 0]
    top_k_df = top_inner_products(
        with_conflicting_columns(
            make_df(spark, rows, VECTOR_SCHEMA), "values", "block", "score"
        ),
        make_df(spark, queries, VECTOR_SCHEMA),
        rows_per_block=50,
        queries_per_block=5,
    )
    assert_same_rows(top_k_df, brute_force(rows, queries, 10))


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    df = make_df(spark, [(1, [1.0]), (2, [-0.5])], VECTOR_SCHEMA)
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    assert_same_rows(
        top_inner_products(df, df), [(1, 1, 2, -512 * 1024), (2, 1, 1, -512 * 1024)]
    )
    assert (
        collect_rows(top_inner_products(empty_df, df))
        == collect_rows(top_inner_products(df, empty_df))
        == []
    )


def test_rejects_vector_component_that_overflows_64_bits(spark):
    vectors_df = make_df(spark, [(1, [1e30]), (2, [1.0])], VECTOR_SCHEMA)
    with pytest.raises(Exception, match="too large"):
        collect_rows(top_inner_products(vectors_df, vectors_df))


@pytest.mark.parametrize(
    ("n_queries", "n_index_blocks", "n_copies"),
    [(0, 1, 1), (500, 1, 4), (10_000, 40, 10), (409_600, 2500, 100)],
)
def test_replicates_index_only_as_needed_for_memory_and_parallelism(
    n_queries, n_index_blocks, n_copies
):
    assert (
        _choose_num_query_blocks(n_queries, 4096, n_index_blocks, n_tasks=100)
        == n_copies
    )
