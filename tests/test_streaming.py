"""Tests for streaming jobs covering restarts, mid-batch failures, and late-data boundaries."""

from decimal import Decimal
from pathlib import Path

import pytest

from slotwise.dataset import PERIODS
from slotwise.storage.snapshots import Snapshots
from slotwise.storage.table import Table
from slotwise.streaming import impressions, totals
from slotwise.streaming.enrichment import enrich_impressions, store_history
from slotwise.streaming.impressions import update_distinct_taps, update_labels
from slotwise.streaming.loads import STREAM_DEFAULTS, read_loads, replay_loads
from slotwise.streaming.payment_pairs import update_payment_pairs
from slotwise.streaming.spells import update_spells
from slotwise.streaming.totals import (
    update_daily_counts,
    update_sliding_revenue,
    update_user_offer_totals,
)
from tests.builders import (
    list_data_files,
    make_event,
    make_events,
    nov,
    make_payment,
    make_raw_tables,
    stopping_at,
)
from tests.compare import assert_same_rows


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that appends rows to the source directories and returns the input streams."""

    def append_rows(**rows_by_source):
        for name, df in make_raw_tables(spark, **rows_by_source).items():
            if name in rows_by_source:
                df.coalesce(1).write.mode("append").parquet(
                    str(tmp_path / "loads" / name)
                )
        return read_loads(spark, str(tmp_path / "loads"))

    return append_rows


def test_daily_counts_tolerate_future_dates_and_batch_replay(spark, lake, arrive):
    future_event = make_event(1, "A", 0, nov(6000), nov(10))
    update_daily_counts(
        lake,
        arrive(
            prints=[make_event(1, "A", 0, nov(9)), future_event],
            taps=[make_event(1, "A", 0, nov(9))],
        ),
    )
    remaining_prints = [
        make_event(1, "A", 0, day, nov(10)) for day in (nov(9), nov(3), nov(2), None)
    ]
    with stopping_at(
        Table, "_keep_readable", lambda table, *_: table.name == "daily_counts"
    ):
        update_daily_counts(lake, arrive(prints=remaining_prints))
    assert_same_rows(
        update_daily_counts(lake, arrive()),
        [(nov(9), "A", 0, 2, 1, 0.5), (nov(3), "A", 0, 1, 0, 0.0)],
    )
    assert_same_rows(
        lake.audit("daily_counts_untimely").read().select("day"),
        [(nov(6000),), (nov(2),), (None,)],
    )
    assert all(spark.conf.get(key, None) is None for key in STREAM_DEFAULTS)


def test_late_taps_update_labels_and_closed_days_are_evicted_from_state(
    spark, lake, arrive, caplog
):
    def run_labels(**rows_by_source):
        return update_labels(lake, arrive(**rows_by_source)).select(
            "user_id", "bol_tap_same_day"
        )

    assert_same_rows(
        run_labels(
            prints=[make_event(1, "A", 0, nov(1))], taps=[make_event(2, "A", 0, nov(1))]
        ),
        [(1, 0)],
    )
    latest_event = make_event(3, "A", 0, nov(20))
    late_print = make_event(2, "A", 0, nov(1), nov(8))
    late_tap = make_event(1, "A", 0, nov(1), nov(8))
    labels_df = run_labels(
        prints=[late_print, latest_event], taps=[late_tap, late_tap, latest_event]
    )
    assert_same_rows(labels_df, [(1, 1), (1, 1), (2, 1), (3, 1)])

    run_labels(prints=[make_event(4, "A", 0, nov(21))])
    state_df = spark.read.format("statestore").load(
        lake.path("state", "labelled_impressions")
    )
    assert_same_rows(state_df.select("key.user_id"), [(3,), (4,)])

    run_labels(prints=[make_event(5, "out of order", 0, nov(1))])
    assert "loads must arrive in order" in caplog.text


def test_new_day_labels_are_written_without_reaggregation(lake, arrive, monkeypatch):
    update_labels(lake, arrive(prints=[make_event(1, "A", 0, nov(1))]))
    original_relabelled = impressions._relabelled
    reaggregated_days = []

    def spy_relabelled(stored_df, changed_df):
        reaggregated_days.extend(row.day for row in changed_df.collect())
        return original_relabelled(stored_df, changed_df)

    monkeypatch.setattr(impressions, "_relabelled", spy_relabelled)
    labels_df = update_labels(
        lake,
        arrive(
            prints=[make_event(2, "A", 0, nov(2))] * 2,
            taps=[make_event(1, "A", 0, nov(1), nov(3))],
        ),
    )
    assert_same_rows(
        labels_df.select("user_id", "bol_tap_same_day"), [(1, 1), (2, 0), (2, 0)]
    )
    assert reaggregated_days == [nov(1)]


def test_taps_are_deduplicated_across_restarts(lake, arrive):
    no_event_data = (nov(1), None, None, nov(2))
    with stopping_at(
        Table, "mark_applied", lambda table, _: table.name == "distinct_taps"
    ):
        update_distinct_taps(
            lake, arrive(taps=[make_event(1, "A", 0, nov(1))] * 2 + [no_event_data])
        )
    late_taps = [
        make_event(*slot, nov(1), nov(8))
        for slot in [(1, "A", 0), (None, None, None), (1, "A", 1)]
    ]
    expected = [(1, "A", 0, nov(1)), (1, "A", 1, nov(1)), (None, None, None, nov(1))]
    assert_same_rows(update_distinct_taps(lake, arrive(taps=late_taps)), expected)


def test_payments_join_taps_regardless_of_arrival_order(lake, arrive):
    update_payment_pairs(
        lake,
        arrive(taps=[make_event(1, "A", 0, nov(1)), make_event(2, "A", 0, nov(20))]),
    )
    late_pays = [make_payment(1, "A", "1.00", nov(1), nov(8))] * 2 + [
        make_payment(3, "A", None, nov(14), nov(21))
    ]
    with stopping_at(Snapshots, "write"):
        update_payment_pairs(lake, arrive(pays=late_pays))
    pairs_df = update_payment_pairs(
        lake,
        arrive(taps=[make_event(3, "A", slot, nov(14), nov(21)) for slot in (0, None)]),
    )
    assert_same_rows(
        pairs_df.select("user_id", "position"), [(1, 0), (1, 0), (3, 0), (3, None)]
    )
    open_days = lake.state("payment_pairs_open_days")
    assert_same_rows(
        open_days.read(open_days.latest_version()).select("day").distinct(),
        [(nov(14),), (nov(20),)],
    )


def test_late_print_merges_two_activity_sessions(lake, arrive):
    def sessionize(*event_and_load_days):
        prints = [
            make_event(1, "A", 0, nov(day), nov(load_day))
            for day, load_day in event_and_load_days
        ]
        return update_spells(lake, arrive(prints=prints)).drop("user_id")

    old_session = (nov(-20), nov(-20), 1, 1)
    initial_df = sessionize((-20, -19), (-4, -3), (-2, -1), (1, 2), (7, 11))
    assert_same_rows(
        initial_df, [old_session, (nov(-4), nov(1), 3, 3), (nov(7), nov(7), 1, 1)]
    )
    closed_files = list_data_files(
        f"{lake.product('activity_spells').path}/closed_on={nov(11)}"
    )

    with stopping_at(Snapshots, "write"):
        sessionize((4, 11), (7, 11))
    single_day_sessions = [(nov(day), nov(day), 1, 1) for day in (11, 30)]
    assert_same_rows(
        sessionize((11, 12), (30, 31)),
        [old_session, (nov(-4), nov(7), 5, 6), *single_day_sessions],
    )
    assert closed_files and closed_files < list_data_files(
        lake.product("activity_spells").path
    )
    with pytest.raises(Exception, match="already closed"):
        sessionize((9, 10))


def test_lifetime_totals_accept_out_of_order_loads(lake, arrive):
    update_user_offer_totals(lake, arrive(prints=[make_event(1, "A", 0, nov(20))]))
    out_of_order_streams = arrive(
        prints=[make_event(1, "A", 0, nov(-90))],
        pays=[make_payment(1, "A", None, None)],
    )
    assert_same_rows(
        update_user_offer_totals(lake, out_of_order_streams),
        [(1, "A", 2, 0, 1, 0, nov(20), None, None)],
    )


def test_batches_write_only_changed_user_offer_pairs_until_compaction(
    lake, arrive, monkeypatch
):
    monkeypatch.setattr(totals, "BATCHES_PER_FOLD", 3)
    update_user_offer_totals(
        lake, arrive(prints=[make_event(user, "A", 0, nov(1)) for user in range(200)])
    )
    table = lake.product("user_offer_totals")
    initial_files = list_data_files(table.path)
    update_user_offer_totals(
        lake, arrive(prints=[make_event(user, "A", 0, nov(2)) for user in (1, 2)])
    )
    assert initial_files < list_data_files(table.path) and table.read().count() == 202
    totals_df = update_user_offer_totals(
        lake, arrive(prints=[make_event(1, "A", 0, nov(3))])
    )
    assert_same_rows(
        totals_df.where("n_prints > 1").select("user_id", "n_prints"), [(1, 3), (2, 2)]
    )
    assert table.read().count() == 200


def test_backlog_is_batched_in_load_order_and_recovers_from_failure(
    spark, lake, tmp_path
):
    pays = [
        make_payment(1, "A", "8.00", nov(40)),
        make_payment(1, "A", "1.00", nov(1)),
        make_payment(2, "A", "2.50", nov(3), nov(10)),
    ]
    pays += [
        make_payment(3, None, None, nov(20)),
        make_payment(4, "too late", "5.00", nov(1), nov(9)),
    ]
    list(
        replay_loads(
            spark,
            {"pays": make_raw_tables(spark, pays=pays)["pays"]},
            str(tmp_path),
            steps=3,
        )
    )
    streams = read_loads(spark, str(tmp_path), bytes_per_batch=1)
    with stopping_at(Table, "_keep_readable"):
        update_sliding_revenue(lake, streams)
    windows = [
        (range(1, 3), "A", 1, "1.00"),
        (range(3, 8), "A", 2, "3.50"),
        (range(8, 10), "A", 1, "2.50"),
    ]
    windows += [(range(20, 27), None, 1, "0"), (range(40, 47), "A", 1, "8.00")]
    expected = [
        (nov(day), offer, n, Decimal(revenue))
        for days, offer, n, revenue in windows
        for day in days
    ]
    assert_same_rows(update_sliding_revenue(lake, streams), expected)
    assert (
        len(list(Path(lake.path("state", "sliding_revenue"), "commits").glob("[0-9]*")))
        == 3
    )


def test_history_storage_and_print_enrichment_are_idempotent(spark, lake, arrive):
    store_history(lake, make_events(spark, [make_event(1, "A", 0, nov(10))]), PERIODS)
    with stopping_at(Table, "mark_applied"):
        enrich_impressions(
            lake, arrive(prints=[make_event(1, "A", 0, nov(24))] * 2), PERIODS
        )
    store_history(lake, make_events(spark), PERIODS)
    late_prints = [make_event(1, "A", 0, day, nov(99)) for day in (nov(30), nov(31))]
    enriched_df = enrich_impressions(lake, arrive(prints=late_prints), PERIODS)
    assert_same_rows(
        enriched_df.select("day", "q_prints_past"),
        [(nov(24), 1), (nov(24), 1), (nov(30), 1)],
    )


@pytest.mark.parametrize(
    "job",
    [update_sliding_revenue, update_distinct_taps, update_payment_pairs, update_spells],
)
def test_empty_input_produces_empty_table(lake, arrive, job):
    assert job(lake, arrive()).count() == 0
