"""Compare sketch estimates with exact counts, using inputs large enough to force approximation."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from slotwise import Events
from slotwise.dataset import Dataset
from slotwise.sketches.audiences import (
    estimate_audience_overlap,
    reach,
    store_daily_audiences,
    estimate_rolling_reach,
)
from slotwise.sketches.distributions import estimate_amount_quantiles, heavy_users
from tests.builders import make_events, nov, make_payment
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(params=["awkward", "crowded"])
def events(request, spark, awkward_folder) -> Events:
    if request.param == "awkward":
        return Dataset(spark, awkward_folder).events()
    # One hot user_id accounts for a third of the rows; the rest form a long tail of about 100,000 users.
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 7, bigint(pow(pmod(hash(id), 1000000) / 1e6, 4) * 400000)) AS user_id",
        "concat('offer ', int(log2(1 + pmod(hash(id, 1), 31)))) AS value_prop",
        "date_add(DATE '2020-10-01', 2 * pmod(hash(id, 2), 20)) AS day",
        "cast(exp(pmod(hash(id, 3), 100000) / 1e4) - 5 AS decimal(18, 2)) AS total",
    )
    return Events(df.drop("total"), df.drop("total").where("day = '2020-10-01'"), df)


def is_within_tolerance(estimate: int, exact: int, scale: int | None = None) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


def group_users_by(df, *keys) -> dict[tuple, list]:
    groups = defaultdict(list)
    for *key, user in collect_rows(df.select(*keys, "user_id").dropna()):
        groups[tuple(key)].append(user)
    return groups


def test_reach(events):
    exact = group_users_by(events.log(), "source", "value_prop")
    for (source, _), users in list(exact.items()):
        exact[source, None] += users
    estimates = collect_rows(reach(events))
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*key, len(users)) for key, users in exact.items()],
    )
    assert all(
        is_within_tolerance(estimate, len(set(exact[source, offer])))
        for source, offer, _, estimate in estimates
    )


def test_rolling_reach(events, lake):
    exact = group_users_by(events.prints, "value_prop", "day")
    sketches_df = store_daily_audiences(lake, events.prints)
    assert sketches_df.where("length(audience) > 17000").count() == 0
    estimates = collect_rows(estimate_rolling_reach(sketches_df))
    assert_same_rows([row[:2] for row in estimates], exact)
    for offer, window_end, *window_estimates in estimates:
        for window_days, estimate in zip((7, 28), window_estimates):
            daily_users = [
                users
                for (group_offer, day), users in exact.items()
                if group_offer == offer and 0 <= (window_end - day).days < window_days
            ]
            assert is_within_tolerance(estimate, len(set().union(*daily_users)))


def test_audience_overlap(events):
    exact = {
        offer: set(users)
        for (offer,), users in group_users_by(events.prints, "value_prop").items()
    }
    estimates = collect_rows(estimate_audience_overlap(events.prints))
    assert_same_rows([row[:2] for row in estimates], combinations(sorted(exact), 2))
    for a, b, union, intersection in estimates:
        exact_union = len(exact[a] | exact[b])
        assert (
            is_within_tolerance(union, exact_union)
            and is_within_tolerance(intersection, len(exact[a] & exact[b]), exact_union)
            and 0 <= intersection <= union
        )


def test_amount_quantiles(events):
    exact = defaultdict(list)
    for offer, total in collect_rows(
        events.pays.select("value_prop", "total")
        .dropna(subset="total")
        .orderBy("total")
    ):
        exact[offer].append(total)
    estimates = collect_rows(estimate_amount_quantiles(events.pays))
    assert_same_rows(
        [row[:2] for row in estimates],
        [(offer, len(totals)) for offer, totals in exact.items()],
    )
    for offer, n, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(exact[offer], value)
            upper_rank = bisect_right(exact[offer], value)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (probability + 0.005) * n + 1
                and upper_rank >= (probability - 0.005) * n - 1
            )


def test_quantiles_preserve_decimal_precision_for_max_amount(spark):
    max_amount = "9999999999999999.99"
    quantiles_df = estimate_amount_quantiles(
        make_events(spark, pays=[make_payment(1, None, max_amount, nov(1))]).pays
    )
    assert_same_rows(quantiles_df, [(None, 1, *[Decimal(max_amount)] * 3)])


def test_heavy_users(events):
    estimates = collect_rows(heavy_users(events))
    for (source,), users in group_users_by(events.log(), "source").items():
        exact, n = Counter(users), len(users)
        heavy_hitters = {
            user: n_rows
            for row_source, user, n_rows, total in estimates
            if row_source == source and total == n
        }
        assert all(
            user in heavy_hitters
            for user, n_rows in exact.items()
            if n_rows >= 0.002 * n
        )
        assert all(
            exact[user] >= 0.001 * n and abs(n_rows - exact[user]) <= 0.001 * n
            for user, n_rows in heavy_hitters.items()
        )
