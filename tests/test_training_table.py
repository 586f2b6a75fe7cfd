from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from slotwise import Events, Periods, build_features
from slotwise.dataset import PERIODS, Dataset
from slotwise.features import pivots
from slotwise.features.training import build_weighted_features
from slotwise.periods import date_range
from slotwise.plans.raw import store_raw
from slotwise.schemas import HISTORY_COLUMNS, PIVOT_TRAINING_SCHEMA, SLOT_KEYS
from tests.builders import (
    make_event,
    make_events,
    nov,
    make_payment,
    make_raw_tables,
    setting,
)
from tests.compare import assert_same_rows

PRINTS = [
    # Cover both sides of each period boundary, a second slot, and a null slot.
    *(make_event(1, "A", 0, nov(day)) for day in (2, 3, 23, 24, 30, 31)),
    make_event(1, "A", 1, nov(24)),
    make_event(1, "A", None, nov(25)),
    make_event(2, "B", 0, nov(25)),
    *[make_event(3, "A", 0, nov(26))] * 2,
    make_event(4, "B", 2, nov(27)),
    make_event(5, None, 0, nov(10)),
    make_event(5, None, 0, nov(28)),
    make_event(6, "A", 0, nov(10)),
    make_event(7, "A", 0, nov(29)),
    make_event(8, "A", 0, None),
]
TAPS = [
    *(make_event(1, "A", 0, nov(day)) for day in (2, 3, 23, 24)),
    make_event(1, "B", 0, nov(15)),
    make_event(2, "B", 0, nov(26)),
    *[make_event(3, "A", 0, nov(26))] * 2,
    make_event(4, "B", 0, nov(10)),
    make_event(4, "B", 1, nov(10)),
    make_event(5, None, 0, nov(28)),
    make_event(7, "A", 0, nov(12)),
]
PAYS = [
    make_payment(1, "A", "1000.00", nov(2)),
    make_payment(1, "A", "10.50", nov(3)),
    make_payment(1, "A", "99.00", nov(15)),
    make_payment(1, "A", "4.25", nov(23)),
    make_payment(1, "A", "500.00", nov(24)),
    make_payment(4, "B", "20.00", nov(10)),
    make_payment(7, "A", None, nov(12)),
]
EXPECTED_ROWS = [
    (1, "A", 0, nov(24), 1, 2, 2, 2, Decimal("14.75")),
    (1, "A", 0, nov(30), 0, 2, 2, 2, Decimal("14.75")),
    (1, "A", 1, nov(24), 0, 0, 0, 2, Decimal("14.75")),
    (1, "A", None, nov(25), 0, 0, 0, 2, Decimal("14.75")),
    (2, "B", 0, nov(25), 0, 0, 0, 0, Decimal("0.00")),
    *[(3, "A", 0, nov(26), 1, 0, 0, 0, Decimal("0.00"))] * 4,
    (4, "B", 2, nov(27), 0, 0, 0, 2, Decimal("40.00")),
    (5, None, 0, nov(28), 0, 0, 0, 0, Decimal("0.00")),
    (7, "A", 0, nov(29), 0, 0, 1, 1, Decimal("0.00")),
]


@pytest.fixture
def events(spark) -> Events:
    return make_events(spark, PRINTS, TAPS, PAYS)


def test_features_match_hand_computed_rows(events):
    features_df = build_features(events, PERIODS)
    assert_same_rows(features_df, EXPECTED_ROWS)
    assert features_df.schema.simpleString() == PIVOT_TRAINING_SCHEMA[1:].simpleString()


def test_prints_and_payments_count_once_without_fan_out(events):
    features_df = build_features(events, PERIODS, fan_out=False).where(
        "user_id IN (3, 4)"
    )
    expected = [
        (3, 0, Decimal("0.00")),
        (3, 0, Decimal("0.00")),
        (4, 1, Decimal("20.00")),
    ]
    assert_same_rows(
        features_df.select("user_id", "q_pays_past", "sum_pays_past"), expected
    )


def test_sums_stay_exact_beyond_input_decimal_precision(spark):
    taps = [make_event(1, "A", 0, nov(10))] * 50
    pays = [make_payment(1, "A", "9999999999999999.99", nov(10))] * 20
    features_df = build_features(
        make_events(spark, [make_event(1, "A", 0, nov(25))], taps, pays), PERIODS
    )
    assert features_df.first().sum_pays_past == Decimal("9999999999999999990.00")


def test_shifting_event_and_pivot_dates_changes_only_day_column(events):
    shifted_events = events.map(lambda df: df.withColumn("day", F.date_add("day", 100)))
    features_df = build_features(shifted_events, Periods(nov(131)))
    assert_same_rows(
        features_df.withColumn("day", F.date_sub("day", 100)), EXPECTED_ROWS
    )


def test_label_week_events_do_not_leak_into_history(spark, events):
    augmented_events = make_events(
        spark,
        PRINTS,
        [*TAPS, make_event(7, "A", 0, nov(24))],
        [*PAYS, make_payment(7, "A", "1.00", nov(24))],
    )
    assert_same_rows(
        *(
            build_weighted_features(inputs, PERIODS).select(
                *SLOT_KEYS, *HISTORY_COLUMNS
            )
            for inputs in (augmented_events, events)
        )
    )


def test_period_lengths_are_configurable(events):
    features_df = build_features(
        events, Periods(nov(31), label_weeks=2, history_weeks=4)
    )
    slot_df = features_df.where("user_id = 1 AND position = 0").select(
        "day", "q_prints_past", "sum_pays_past"
    )
    assert_same_rows(
        slot_df, [(nov(day), 2, Decimal("1010.50")) for day in (23, 24, 30)]
    )


def test_multi_pivot_build_matches_separate_builds_across_passes(
    spark, awkward_folder, monkeypatch
):
    monkeypatch.setattr(pivots, "PIVOTS_PER_PASS", 2)
    events = Dataset(spark, awkward_folder).events()
    requested_periods = [
        Periods(nov(31)),
        Periods(nov(9), history_weeks=1),
        Periods(nov(26)),
        Periods(nov(31)),
    ]
    combined_df = pivots.build_weighted_features_by_pivot(
        events, requested_periods, as_loaded=True
    )
    expected = [
        (periods.pivot, *row)
        for periods in set(requested_periods)
        for row in build_weighted_features(events.loaded_by(periods.pivot), periods)
        .select(combined_df.columns[1:])
        .collect()
    ]
    assert_same_rows(combined_df, expected)


def test_plan_prunes_partitions_and_avoids_python_udfs(spark, lake, capsys):
    store_raw(lake, make_raw_tables(spark, PRINTS, TAPS, PAYS))
    # Disable AQE so the plan shows the reuse it would find at runtime: both row replication branches share the scans.
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        build_features(Events.from_lake(lake), PERIODS).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("PartitionFilters") == plan.count("ReadSchema") == 4
    assert (plan.count("/raw/prints"), plan.count("Join type")) == (1, 2)
    for forbidden_term in (
        "Python",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "load_day",
    ):
        assert forbidden_term not in plan


@pytest.mark.parametrize(
    "pivot",
    [None, "", "2020-02-30", "20201201", "2020-12-1", 20201201, datetime(2020, 12, 1)],
)
def test_invalid_pivots_are_rejected(pivot):
    with pytest.raises(ValueError, match="pivot date"):
        Periods(pivot)


def test_period_boundaries_and_date_ranges():
    periods = Periods("2020-12-01")
    assert (periods.history_start, periods.label_start, periods.pivot) == (
        nov(3),
        nov(24),
        date(2020, 12, 1),
    )
    assert periods.previous().pivot == nov(24)
    assert date_range("2020-11-30", nov(31)) == [nov(30), nov(31)]
    with pytest.raises(ValueError, match="at least one week"):
        Periods(nov(1), history_weeks=0)
