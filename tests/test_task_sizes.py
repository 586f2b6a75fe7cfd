"""Tests that task size stays bounded as input grows and that small updates do not shuffle large tables."""

import pytest
from pyspark.sql import functions as F

from slotwise import Events, session
from slotwise.dataset import PERIODS, PIVOT, Dataset
from slotwise.features import queries as features
from slotwise.models import backtest
from slotwise.models import queries as models
from slotwise.plans import build, daily_activity, late_rows
from slotwise.plans import queries as plans
from slotwise.reports import queries as reports
from slotwise.schemas import SOURCES
from slotwise.session import INITIAL_PARTITIONS, get_session_for_size
from tests.builders import (
    list_data_files,
    make_event,
    make_events,
    largest_task_share,
    nov,
    make_raw_tables,
    setting,
    stopping_at,
)
from tests.compare import assert_same_rows

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_sized_session_scales_partitions_without_modifying_original_session(spark):
    original_conf = spark.conf.getAll
    partition_counts = [
        get_session_for_size(spark, gigabytes << 30).conf.get(INITIAL_PARTITIONS, None)
        for gigabytes in (0, 1, 6)
    ]
    assert partition_counts == [None, "256", "1536"]
    assert get_session_for_size(spark, 0) is get_session_for_size(
        get_session_for_size(spark, 1), 2
    )
    with setting(spark, MAX_PARTITION_BYTES_KEY, "64k"), setting(
        spark, "spark.sql.session.timeZone", "Asia/Tokyo"
    ):
        conf = get_session_for_size(spark, 0).conf
        assert (
            conf.get(MAX_PARTITION_BYTES_KEY),
            conf.get("spark.sql.session.timeZone"),
        ) == ("64k", "Asia/Tokyo")
    assert spark.conf.getAll == original_conf


def test_late_rows_do_not_reaggregate_entire_day(spark, lake, monkeypatch):
    keys = [(1, "A", 0, nov(1)), (None, None, 0, nov(1)), (2, "A", 0, None)]
    initial_prints = [make_event(user, "A", 0, nov(1)) for user in range(2_000)] + [
        make_event(*key) for key in keys
    ]
    events = make_events(
        spark,
        initial_prints,
        [
            make_event(*key, nov(5))
            for key in [*keys, (1, "B", 0, nov(1)), (1, "A", 0, nov(4))]
        ],
    )
    daily_activity.build_activity(lake, nov(2), events)
    original_added = daily_activity._added
    reaggregated_counts = []

    def spy_added(stored_df, incoming_df):
        reaggregated_counts.append(stored_df.count())
        return original_added(stored_df, incoming_df)

    monkeypatch.setattr(daily_activity, "_added", spy_added)
    assert daily_activity.merge_activity(lake, nov(5), events)
    assert len(keys) <= sum(reaggregated_counts) < 100
    assert_same_rows(
        daily_activity.get_activity_table(lake).read(),
        daily_activity.daily_activity(events),
    )


def test_merges_do_not_accumulate_small_files(spark, lake):
    def make_df(start, end):
        return spark.range(start, end).select(
            F.xxhash64("id").alias("key"), F.lit(nov(1)).alias("day")
        )

    table = lake.product("merged", "day")
    table.replace(make_df(3, 5_000))
    for key in range(3):
        assert table.merge(
            make_df(key, key + 1),
            ["key"],
            lambda stored_df, incoming_df: stored_df.union(incoming_df),
        )
    assert len(list_data_files(table.path)) == 2
    assert_same_rows(table.read(), make_df(0, 5_000))


@pytest.fixture
def large_input(spark, monkeypatch):
    """Use a few small files to simulate a large input, which Spark partitions by size rather than core count."""
    monkeypatch.setitem(session.MAX_TASK_BYTES, MAX_PARTITION_BYTES_KEY, 1 << 20)
    with setting(spark, "spark.sql.files.minPartitionNum", "1"):
        yield


def test_new_table_is_validated_in_small_tasks(spark, lake, large_input):
    assert lake.product("checked").replace(
        spark.range(0, 800, 1, 8), lambda df: largest_task_share(df) < 0.25
    )


def test_published_table_is_read_in_small_tasks(spark, lake, large_input):
    assert (
        largest_task_share(lake.publish("published", spark.range(0, 800, 1, 8))) < 0.25
    )


def test_dashboard_reads_training_table_in_small_tasks(spark, lake, large_input):
    lake.publish(
        build.TRAINING_TABLE,
        spark.range(0, 800, 1, 8),
        build.format_pivot_marker(PIVOT),
    )
    with stopping_at(build, "filter_totals", lambda df: largest_task_share(df) < 0.25):
        build.refresh_dashboard(lake)


def test_late_rows_are_compared_with_training_table_in_small_tasks(
    spark, lake, large_input
):
    lake.publish(
        build.TRAINING_TABLE,
        spark.range(0, 800, 1, 8),
        build.format_pivot_marker(PIVOT),
    )
    with stopping_at(
        late_rows, "count_copies", lambda df: largest_task_share(df) < 0.25
    ):
        late_rows.merge_late_events(lake, PIVOT, PIVOT, make_events(spark))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("events")
    for name, df in make_raw_tables(
        spark, [make_event(user, "A", 0, nov(25)) for user in range(800)]
    ).items():
        df.repartition(8).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_raw_tables_are_read_in_small_tasks(spark, lake, folder, large_input):
    for name in SOURCES:
        lake.raw(name).replace(Dataset(spark, folder).table(name).repartition(8))
    assert largest_task_share(Events.from_lake(lake).prints) < 0.25


def test_backtest_predictions_are_evaluated_in_small_tasks(
    spark, lake, folder, large_input
):
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        stopping_at(backtest, "measure", lambda df, *_: largest_task_share(df) < 0.25),
    ):
        backtest.backtest(
            lake, Dataset(spark, folder).events(), [PERIODS], penalties=[30.0]
        )


COUNTING_QUERIES = [
    plans.carousel_features,
    reports.feature_drift,
    reports.feature_summary,
    features.features_without_fanout,
    plans.replaced_training_table,
    models.tap_model_calibration,
    models.tap_model_odds,
    models.tap_model_scores,
    reports.tap_rate_by_history,
    models.tap_feature_importance,
    models.tap_model_backtest,
    features.impression_recency,
]


@pytest.mark.parametrize("query", COUNTING_QUERIES)
def test_events_are_counted_in_small_tasks(spark, folder, large_input, query):
    with stopping_at(
        Events, "log", lambda events, *_: largest_task_share(events.prints) < 0.25
    ):
        query(spark, folder)
