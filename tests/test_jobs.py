"""Tests for how reruns, interruptions and invalid arguments affect the tables that batch jobs write."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from slotwise import Events, Periods, build_features
from slotwise.dataset import PERIODS, PIVOT
from slotwise.features.history import count_events_by_slot
from slotwise.plans import build, plain_sql, queries
from slotwise.plans.backfill import backfill, catch_up, get_pivot_store, store_pivots
from slotwise.plans.compaction import append_loads, compact_days, get_daily_file_stats
from slotwise.plans.daily_activity import (
    get_activity_table,
    build_activity,
    daily_activity,
    merge_activity,
)
from slotwise.plans.late_rows import merge_late_events
from slotwise.plans.raw import (
    apply_reloads,
    rebuild_affected_pivots,
    refresh_products,
    store_raw,
)
from slotwise.plans.sliding_history import slide_history
from slotwise.plans.user_sql import ProductJob, build_from_sql, run_product_jobs
from slotwise.schemas import RAW_EVENT_SCHEMA
from slotwise.storage.files import FileSystem
from slotwise.storage.scratch import stash
from slotwise.storage.snapshots import Snapshots
from slotwise.storage.table import Table
from tests.builders import (
    list_data_files,
    make_event,
    make_events,
    make_df,
    nov,
    make_payment,
    make_raw_tables,
    setting,
    stopping_at,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows


def test_rejects_invalid_dates_before_writing(spark, lake):
    with pytest.raises(ValueError, match="pivot date"):
        build.build_training_table(lake, None, make_events(spark))
    for job in (backfill, catch_up):
        with pytest.raises(ValueError, match="before it starts"):
            job(lake, nov(2), nov(1), make_events(spark))
    assert not Path(lake.root).exists()


def test_publishes_table_only_if_blocking_checks_pass(spark, lake, monkeypatch):
    null_key_events = make_events(spark, [make_event(None, "A", 0, nov(25))])
    assert build.build_and_publish_training_table(lake, PIVOT, null_key_events)
    published_files = list_data_files(lake.product(build.TRAINING_TABLE).path)

    assert not build.build_and_publish_training_table(lake, PIVOT, make_events(spark))
    monkeypatch.setattr(
        build,
        "build_features",
        lambda *args: build_features(*args).withColumn("day", F.lit(PIVOT)),
    )
    assert not build.build_and_publish_training_table(lake, PIVOT, null_key_events)

    assert list_data_files(lake.product(build.TRAINING_TABLE).path) == published_files
    failed_checks_df = (
        lake.audit(build.CHECKS_TABLE)
        .read()
        .where("n_failed > 0")
        .select("rule_name", "is_blocking")
    )
    assert_same_rows(
        failed_checks_df, [("day_outside_week", True), ("null_key", False)]
    )


def test_backfill_overwrites_pivot_partitions_even_with_empty_results(spark, lake):
    backfill(lake, nov(8), nov(10), make_events(spark, [make_event(1, "A", 0, nov(7))]))
    backfill(lake, nov(9), nov(10), make_events(spark, [make_event(2, "A", 0, nov(9))]))
    assert_same_rows(
        get_pivot_store(lake).read().select("pivot_date", "user_id"),
        [(nov(8), 1), (nov(10), 2)],
    )


def test_catch_up_defers_incomplete_runs_and_skips_built_runs(spark, lake):
    days = [nov(day) for day in range(1, 33)]
    prints = [make_event(1, "A", 0, day) for day in days]
    payments_with_late_row = [
        make_payment(1, "A", "1.00", day, nov(32) if day == nov(30) else None)
        for day in days
    ]
    runs_df = catch_up(
        lake,
        nov(30),
        nov(32),
        make_events(spark, prints, prints, payments_with_late_row),
    )
    expected = [(nov(30), "built", 7), (nov(31), "held", 0), (nov(32), "built", 7)]
    assert_same_rows(
        runs_df.groupBy("pivot_date", "status").agg(F.count("user_id")), expected
    )

    files_before = list_data_files(lake.product("daily_features").path)
    catch_up(
        lake,
        nov(30),
        nov(32),
        make_events(
            spark, prints, prints, [make_payment(1, "A", "1.00", day) for day in days]
        ),
    )
    assert files_before < list_data_files(lake.product("daily_features").path)
    assert_same_rows(
        lake.audit("daily_runs").read(), [(nov(day), "built") for day in (30, 31, 32)]
    )


def test_reload_rewrites_only_affected_day_and_pivot_partitions(spark, lake):
    prints = [make_event(1, "A", 0, nov(day)) for day in (9, 10, 37, 38)]
    store_raw(
        lake,
        make_raw_tables(
            spark,
            prints,
            [make_event(1, "A", 0, nov(9)), make_event(2, "A", 0, nov(10))],
        ),
    )
    store_pivots(
        get_pivot_store(lake),
        make_events(spark, prints),
        [Periods(nov(day)) for day in (10, 11, 38, 39)],
    )
    unaffected_paths = [
        f"{lake.raw('taps').path}/day={nov(9)}",
        f"{get_pivot_store(lake).path}/pivot_date={nov(39)}",
    ]
    files_before = [list_data_files(path) for path in unaffected_paths]

    reloads = [
        make_event(3, "A", 0, nov(10), nov(40)),
        make_event(1, "A", 0, nov(10), nov(41)),
        make_event(4, "A", 0, None, nov(41)),
    ]
    for _ in range(2):
        assert apply_reloads(
            lake, "taps", make_df(spark, reloads, RAW_EVENT_SCHEMA)
        ) == [nov(10)]
    assert rebuild_affected_pivots(lake, [nov(10)]) == [nov(11), nov(38)]

    assert_same_rows(
        lake.raw("taps").read().select("day", "user_id"), [(nov(9), 1), (nov(10), 1)]
    )
    assert_same_rows(
        lake.audit("taps_rejected_reloads").read().select("user_id"), [(4,)]
    )
    assert_same_rows(
        get_pivot_store(lake).read([nov(38)]).select("q_taps_past"), [(1,)]
    )
    assert (
        all(files_before)
        and [list_data_files(path) for path in unaffected_paths] == files_before
    )


def test_merge_late_events_is_idempotent(spark, lake):
    prints = [
        make_event(1, "A", 0, nov(25)),
        make_event(2, "A", 0, nov(25)),
        make_event(None, "A", 0, nov(25), nov(33)),
    ]
    events = make_events(
        spark,
        prints,
        [make_event(1, "A", 1, nov(5))],
        [make_payment(1, "A", "3.00", nov(5), nov(32))],
    )
    build.build_training_table(lake, PIVOT, events.loaded_by(PIVOT))
    changes_df = merge_late_events(lake, PIVOT, PIVOT, events)
    assert_same_rows(
        changes_df.select("user_id", "change"),
        [(1, "updated"), (2, "unchanged"), (None, "inserted")],
    )

    table = lake.product(build.TRAINING_TABLE)
    assert_same_rows(table.read(), build_features(events, PERIODS))
    merged_files = list_data_files(table.path)
    assert_same_rows(
        merge_late_events(lake, PIVOT, PIVOT, events).select("change"),
        [("unchanged",)] * 3,
    )
    with pytest.raises(ValueError, match="built for the pivot 2020-12-01"):
        merge_late_events(lake, nov(26), nov(26), events)
    assert list_data_files(table.path) == merged_files

    merge_late_events(
        lake,
        PIVOT,
        nov(33),
        make_events(spark, [make_event(7, "A", 0, nov(25), nov(34))]),
    )
    assert merged_files < list_data_files(table.path) and table.read().count() == 4


def test_sliding_history_resumes_and_counts_only_window_boundary_days(spark, lake):
    mid_window_rows = [make_event(2, "stays", 0, nov(10))]
    boundary_rows = [
        make_event(1, "leaves", 0, nov(2)),
        make_event(2, "stays", 0, nov(1)),
        *[make_event(3, "enters", 0, nov(22))] * 2,
    ]
    slide_history(lake, nov(29), make_events(spark, mid_window_rows + boundary_rows))
    guarded_user_id = F.when(
        F.col("day") == nov(10), F.raise_error("a middle day was counted again")
    ).otherwise(F.col("user_id"))
    events = make_events(
        spark, mid_window_rows + boundary_rows, [make_event(2, "stays", 0, nov(23))]
    )
    guarded_events = events.map(
        lambda df: stash(df).withColumn("user_id", guarded_user_id)
    )
    with stopping_at(
        Snapshots, "write", lambda _, version, *args: version == PIVOT.toordinal()
    ):
        slide_history(lake, PIVOT, guarded_events)
    assert_same_rows(
        slide_history(lake, PIVOT, guarded_events),
        [(2, "stays", 0, 1, 1), (3, "enters", 0, 2, 0)],
    )
    with pytest.raises(ValueError, match="before it starts"):
        slide_history(lake, nov(30), guarded_events)


def test_sliding_history_matches_full_recount_after_late_rows_and_reloads(
    spark, lake, caplog
):
    caplog.set_level("INFO", "slotwise")
    on_time = [make_event(1, "A", 0, nov(day)) for day in (1, 2, 3, 9, 21)]
    late_batch = [
        make_event(user_id, "A", 0, nov(day), nov(30))
        for user_id, day in [(1, 1), (2, 1), (3, 2)]
    ]
    later_batch = [make_event(4, "A", 0, nov(9), nov(31))]
    reloaded = [*on_time[2:], *later_batch, make_event(5, "A", 0, nov(2), nov(32))]
    steps = [
        (29, on_time, 1),
        (30, on_time + late_batch, 1),
        (30, on_time + late_batch + later_batch, 1),
        (31, reloaded, 2),
    ]
    for pivot, prints, n_recounts in steps:
        events = make_events(spark, prints, prints[:2])
        expected_df = count_events_by_slot(
            events.where(Periods(nov(pivot)).in_history())
        )
        assert_same_rows(slide_history(lake, nov(pivot), events), expected_df)
        assert caplog.text.count("counting the whole history") == n_recounts


def test_reload_refreshes_training_table_activity_and_history(spark, lake):
    prints = [make_event(1, "A", 0, nov(25))]
    store_raw(lake, make_raw_tables(spark, prints, [make_event(1, "A", 0, nov(10))]))
    for job in (build.build_training_table, build_activity, slide_history):
        job(lake, PIVOT)
    refresh_products(
        lake,
        apply_reloads(
            lake,
            "taps",
            make_df(spark, [make_event(2, "A", 0, nov(10))], RAW_EVENT_SCHEMA),
        ),
    )
    assert_same_rows(
        lake.product(build.TRAINING_TABLE).read().select("q_taps_past"), [(0,)]
    )
    assert_same_rows(
        get_activity_table(lake).read(), daily_activity(Events.from_lake(lake))
    )
    assert_same_rows(slide_history(lake, PIVOT), [(2, "A", 0, 0, 1)])


def test_merge_activity_applies_each_load_exactly_once(spark, lake):
    prints = [
        make_event(1, "A", 0, nov(1)),
        make_event(1, "A", 0, nov(2)),
        make_event(1, "A", 0, nov(1), nov(4)),
    ]
    events = make_events(
        spark,
        prints,
        [make_event(None, None, 0, None, nov(5))],
        [make_payment(1, "A", "2.00", nov(1), nov(5))],
    )
    table = get_activity_table(lake)
    build_activity(lake, nov(3), events)
    unaffected_files = list_data_files(f"{table.path}/day={nov(2)}")
    with stopping_at(Table, "mark_applied"):
        merge_activity(lake, nov(5), events)
    assert [merge_activity(lake, nov(day), events) for day in (5, 4, 4, 2)] == [
        False,
        True,
        False,
        False,
    ]
    assert_same_rows(table.read(), daily_activity(events))
    assert list_data_files(f"{table.path}/day={nov(2)}") == unaffected_files


def test_compaction_recovers_from_interruption_and_skips_compact_partitions(
    spark, lake
):
    rows = [
        make_event(1, "A", 0, day, nov(load_day))
        for day in (nov(1), None)
        for load_day in (2, 3, 3, 4)
    ]
    rows.append(make_event(2, "A", 0, nov(2)))
    table = lake.raw("prints", "day")
    for _ in range(2):
        append_loads(table, make_df(spark, rows, RAW_EVENT_SCHEMA))
    assert_same_rows(
        get_daily_file_stats(table).select("day", "n_files"),
        [(nov(1), 3), (None, 3), (nov(2), 1)],
    )
    unaffected_files = list_data_files(f"{table.path}/day={nov(2)}")

    with stopping_at(FileSystem, "move_if_present"):
        compact_days(table)
    assert_same_rows(compact_days(table).select("n_files_after"), [(1,)] * 3)
    assert_same_rows(table.read(), rows)
    assert list_data_files(f"{table.path}/day={nov(2)}") == unaffected_files


def test_compacts_large_partition_to_target_file_size(spark, lake):
    table = lake.raw("large", "day")
    load_day = F.date_add(F.lit(nov(2)), (F.col("id") % 12).cast("int"))
    columns = {"noise": F.xxhash64("id"), "day": F.lit(nov(1)), "load_day": load_day}
    append_loads(table, spark.range(60_000).withColumns(columns))
    target_bytes = get_daily_file_stats(table).first().n_bytes // 3
    assert collect_rows(compact_days(table, target_bytes)) == [(nov(1), 12, 3)]
    assert all(
        0.8 < file.stat().st_size / target_bytes < 1.2
        for file in list_data_files(table.path)
    )
    assert (
        table.read().select("id").distinct().count() == table.read().count() == 60_000
    )

    full_size_files = list_data_files(table.path)
    append_loads(table, spark.range(2).withColumns(columns))
    assert collect_rows(compact_days(table, target_bytes)) == [(nov(1), 5, 4)]
    compacted_files = list_data_files(table.path)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "50000"):
        assert collect_rows(compact_days(table, target_bytes)) == [(nov(1), 4, 4)]
    assert (
        full_size_files < compacted_files == list_data_files(table.path)
        and table.read().count() == 60_002
    )


def test_compaction_preserves_rows(spark, awkward_folder):
    stats_df = queries.compact_raw_days(spark, awkward_folder)
    assert_matches_sql(
        stats_df.drop("n_files_before", "n_files_after"),
        plain_sql.DAYS_AFTER_COMPACTION,
        awkward_folder,
    )
    assert stats_df.where("n_files_before < n_loads OR n_files_after <> 1").count() == 0


def test_sql_parameters_are_validated_and_bound_as_literals(spark, lake, tmp_path):
    store_raw(
        lake,
        {
            "prints": make_df(
                spark,
                [make_event(1, "A", 0, nov(1)), make_event(2, "B", 0, nov(1))],
                RAW_EVENT_SCHEMA,
            )
        },
    )
    (tmp_path / "shown.sql").write_text(
        "SELECT user_id FROM IDENTIFIER('raw_' || :environment || '_prints') "
        "WHERE day < :pivot_date AND event_data.value_prop = :offer"
    )
    error_cases = {
        "needs the parameter offer": {"pivot_date": "2020-11-02"},
        "got None": {"offer": "A"},
        "got '2020-11-31'": {"pivot_date": "2020-11-31", "offer": "A"},
        "must be the lake's": {
            "pivot_date": "2020-11-02",
            "offer": "A",
            "environment": "dev",
        },
    }
    for message, parameters in error_cases.items():
        with pytest.raises(ValueError, match=message):
            build_from_sql(lake, "shown", parameters, tmp_path)
    assert not lake.product("shown").exists()
    assert collect_rows(
        build_from_sql(
            lake, "shown", {"pivot_date": "2020-11-02", "offer": "A"}, tmp_path
        )
    ) == [(1,)]
    # This synthetic SQL injection payload must be treated as a string literal.
    assert (
        collect_rows(
            build_from_sql(
                lake, "shown", {"pivot_date": nov(2), "offer": "' OR ''='"}, tmp_path
            )
        )
        == []
    )


def test_jobs_are_validated_up_front_and_run_in_dependency_order_with_typed_parameters(
    lake, tmp_path
):
    (tmp_path / "first.sql").write_text(
        "SELECT id AS n, :pivot_date AS pivot FROM range(5)"
    )
    (tmp_path / "second.sql").write_text(
        "SELECT n, typeof(:least) AS kind FROM product_prd_first WHERE n >= :least"
    )

    def run_jobs(min_param: dict | None, first_job_deps: tuple = ()) -> None:
        base_params = {"pivot_date": {"type": "date", "value": "2020-12-01"}}
        job_configs = {
            "second": {
                "depends_on": "first",
                "parameters": base_params | ({"least": min_param} if min_param else {}),
            },
            "first": {"depends_on": first_job_deps, "parameters": base_params},
        }
        for name, config in job_configs.items():
            (tmp_path / f"{name}.json").write_text(
                json.dumps({"table": name, **config})
            )
        run_product_jobs(
            lake,
            [ProductJob.from_file(tmp_path / f"{name}.json") for name in job_configs],
        )

    min_param = {"type": "decimal", "value": 3.5}
    error_cases = {
        "needs the parameter least": (None,),
        "must be of type integer": ({"type": "integer", "value": "3"},),
        "needs a type": ({"value": 3},),
        "cycle": (min_param, ("second",)),
        "no job builds absent": (min_param, ("absent",)),
    }
    for message, arguments in error_cases.items():
        with pytest.raises(ValueError, match=message):
            run_jobs(*arguments)
    assert not Path(lake.root).exists()
    run_jobs(min_param)
    assert collect_rows(lake.product("second").read()) == [(4, "decimal(2,1)")]
