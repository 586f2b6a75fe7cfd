import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from slotwise.functions.numbers import power_of_two_bucket
from slotwise.functions.text import normalize_text
from slotwise.operators.copies import count_copies, repeat_rows
from slotwise.operators.joins import join_lookup, semi_join, anti_join
from slotwise.operators.pairs import count_cooccurrences, generate_row_pairs
from slotwise.operators.ranks import with_row_index, with_cumulative_weight
from tests.builders import make_df, largest_task_share, setting
from tests.compare import assert_same_rows, collect_rows


def test_count_copies_inverts_repeat_rows(spark):
    counts = [
        (None, 2),
        ("one", 1),
        ("a run", 256),
        ("just over", 257),
        ("long runs", 70_001),
    ]
    assert_same_rows(
        count_copies(
            repeat_rows(
                make_df(spark, [*counts, ("none", 0)], "k string, n_copies long")
            )
        ),
        counts,
    )


def test_repeat_rows_distributes_duplicates_across_tasks(spark):
    assert (
        largest_task_share(
            repeat_rows(make_df(spark, [("hot", 1_000_000)], "k string, n_copies long"))
        )
        < 0.2
    )


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0], ids=["broadcast", "salted"])
def test_lookup_join(spark, broadcast_bytes):
    df = make_df(
        spark, [(1, 10), (1, 11), (2, 12), (None, 13), (1, None)], "k long, serial long"
    )
    lookup_df = make_df(
        spark, [(1, "one"), (3, "three"), (None, "null")], "k long, name string"
    )
    joined_df = join_lookup(
        df,
        lookup_df,
        ["k"],
        spread_by="serial",
        how="left",
        broadcast_bytes=broadcast_bytes,
    )
    assert_same_rows(
        joined_df,
        [
            (1, 10, "one"),
            (1, 11, "one"),
            (2, 12, None),
            (None, 13, None),
            (1, None, "one"),
        ],
    )


def test_salted_lookup_join_distributes_hot_key_across_tasks(spark):
    df = spark.range(10_000, numPartitions=1).withColumn(
        "k", F.signum("id").cast("long")
    )
    joined_df = join_lookup(
        df, make_df(spark, [(1,)], "k long"), ["k"], spread_by="id", broadcast_bytes=0
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert largest_task_share(joined_df) < 0.3


def test_semi_and_anti_joins_are_null_safe(spark):
    df = make_df(spark, [(1,), (2,), (None,)], "k long")
    keys_df = make_df(spark, [(None,), (2,), (2,)], "k long")
    assert_same_rows(semi_join(df, keys_df, ["k"]), [(2,), (None,)])
    assert_same_rows(anti_join(df, keys_df, ["k"]), [(1,)])


def test_row_index_follows_sort_order_across_partitions(spark):
    indexed_df = with_row_index(
        spark.range(20_000).withColumn("key", F.hash("id")), ["key", "id"], "place"
    )
    assert len(indexed_df.inputFiles()) > 1
    assert [
        index
        for *_, index in sorted(collect_rows(indexed_df.select("key", "id", "place")))
    ] == list(range(20_000))


def test_cumulative_weight_matches_brute_force_sum(spark):
    rng = random.Random(3)
    cents = {
        rng.randint(-(10**digits), 10**digits)
        for digits in range(1, 26)
        for _ in range(8)
    }
    cents |= {0, *range(10**20, 10**20 + 5)}
    histogram = [
        (group, Decimal(value).scaleb(-2), rng.randint(1, 9))
        for value in cents
        for group in "ab"
    ]
    expected = [
        (group, value, sum(w for g, v, w in histogram if g == group and v < value))
        for group, value, _ in histogram
    ]
    cumulative_df = with_cumulative_weight(
        make_df(spark, histogram, "g string, v decimal(28, 2), w long"), ["g"], "v", "w"
    )
    assert_same_rows(cumulative_df.select("g", "v", "weight_below"), expected)


@pytest.mark.parametrize("tile_items", [512, 4], ids=["one tile", "many tiles"])
def test_cooccurrence_counts_match_brute_force(spark, tile_items):
    rng = random.Random(5)
    items = ["", " ", "\U0001f381", *"abcdefghijklmn"]
    rows = [
        (group, item, rng.random() < 0.4)
        for group in range(80)
        for item in (items if group == 0 else rng.sample(items, rng.randint(1, 5)))
    ]
    expected = Counter(
        (a, b)
        for a_group, a, a_won in rows
        for b_group, b, b_won in rows
        if a_group == b_group and a_won and not b_won
    )
    df = make_df(spark, rows, "g long, item string, won boolean")
    counts_df = count_cooccurrences(
        df, ["g"], "item", F.col("won"), ~F.col("won"), tile_items
    )
    assert_same_rows(counts_df, [(*pair, n) for pair, n in expected.items()])


def test_generates_each_row_pair_exactly_once(spark):
    pairs_df = generate_row_pairs(spark.range(11), "id", tile_rows=3).select(
        "a.id", "b.id"
    )
    assert_same_rows(pairs_df, combinations(range(11), 2))


def test_power_of_two_bucket_is_exact_at_boundaries(spark):
    expected_buckets = {
        "-8": 0,
        "0.99": 0,
        "1": 1,
        "7.99": 4,
        "8": 8,
        f"{2**49 - 1}.99": 2**48,
        f"{2**49}": 2**49,
    }
    df = make_df(
        spark, [(Decimal(value),) for value in expected_buckets], "v decimal(28, 2)"
    )
    assert [
        bucket for (bucket,) in collect_rows(df.select(power_of_two_bucket(F.col("v"))))
    ] == list(expected_buckets.values())


def test_normalize_text(spark):
    expected = {" CAFÉ ": "café", "\tA ": "\ta ", "  ": "", "İI": "i̇i", None: None}
    df = make_df(spark, [(text,) for text in expected], "s string")
    assert_same_rows(df.select("s", normalize_text("s")), expected.items())
