import json

import pytest

from slotwise.cli import main
from slotwise.dataset import Dataset
from slotwise.plans.raw import store_raw
from slotwise.plans.reporting import REPORTS, publish_report
from slotwise.schemas import SOURCES
from slotwise.session import map_concurrently
from slotwise.storage.scratch import get_scratch_root
from tests.builders import (
    list_data_files,
    write_delivery_file,
    make_event,
    nov,
    make_raw_tables,
)
from tests.compare import assert_same_rows


@pytest.fixture
def run(lake):
    return lambda *args: main(
        ["--lake", lake.root, "--environment", lake.environment, *map(str, args)]
    )


def test_ingests_custom_source_from_manifest(lake, run, tmp_path):
    source_config = {
        "name": "refunds",
        "format": "csv",
        "partition_column": "on",
        "file_pattern": "back_?.txt",
    }
    (tmp_path / "manifest.json").write_text(
        json.dumps([{**source_config, "schema": "`on` date, cents int"}])
    )
    write_delivery_file(
        tmp_path / "landing", "back_1.txt", "on,cents", "2020-11-01,250"
    )
    write_delivery_file(tmp_path / "landing", "backX1.txt", "not a refund")
    run(
        "ingest",
        "--landing",
        tmp_path / "landing",
        "--manifest",
        tmp_path / "manifest.json",
    )
    assert_same_rows(
        lake.raw("refunds").read().drop("load_day", "delivery_id"), [(nov(1), 250)]
    )
    assert lake.audit("refunds_verdicts").read().count() == 1


def test_load_is_streamed_exactly_once_and_scratch_files_are_cleaned_up(
    spark, lake, run, tmp_path
):
    store_raw(
        lake,
        make_raw_tables(
            spark,
            [make_event(1, "A", 0, nov(1)), make_event(1, "A", 0, nov(2))],
            [make_event(1, "A", 0, nov(1))],
        ),
    )
    scratch_root = get_scratch_root(spark).removeprefix("file:")
    files_before = list_data_files(scratch_root)
    for _ in range(2):
        run("feed", "--loads", tmp_path / "loads", "--load-day", nov(2))
    run("stream", "daily-counts", "--loads", tmp_path / "loads")
    assert_same_rows(lake.product("daily_counts").read(), [(nov(1), "A", 0, 1, 1, 1.0)])
    run("report", "abnormal_users")
    assert list_data_files(scratch_root) == files_before


def test_rolling_reach_reprocesses_only_changed_days(spark, lake, run):
    store_raw(lake, make_raw_tables(spark, [make_event(1, "A", 0, nov(1))]))
    run("reach")
    store_raw(
        lake,
        make_raw_tables(
            spark,
            [make_event(1, "not summarised", 0, nov(1)), make_event(2, "A", 0, nov(9))],
        ),
    )
    run("reach", "--since", nov(9))
    assert_same_rows(
        lake.product("approx_rolling_reach").read(),
        [("A", nov(1), 1, 1), ("A", nov(9), 1, 2)],
    )


def test_invalid_date_or_missing_table_exits_with_error_message(run, capsys):
    with pytest.raises(SystemExit):
        run("build", "--pivot", "2020-13-01")
    assert "invalid iso_date value" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="there is no table at"):
        run("build", "--pivot", "2020-12-01")


def test_publishes_every_report_from_edge_case_data(spark, lake, awkward_folder):
    store_raw(
        lake, {name: Dataset(spark, awkward_folder).table(name) for name in SOURCES}
    )
    row_counts = map_concurrently(
        spark, lambda name: publish_report(lake, name, "2020-12-01").count(), REPORTS
    )
    assert [name for name, row_count in zip(REPORTS, row_counts) if not row_count] == []


def test_maintenance_and_model_commands_populate_output_tables(
    spark, lake, run, awkward_folder, tmp_path
):
    store_raw(
        lake, {name: Dataset(spark, awkward_folder).table(name) for name in SOURCES}
    )
    pivot_args = ["--pivot", nov(31)]
    loads_args = ["--loads", tmp_path / "loads"]
    run("compact", "prints")
    run("build", *pivot_args)
    run("merge-late", *pivot_args, "--built-on", nov(31))
    run("catch-up", "--first", nov(30), "--last", nov(31))
    run("slide-history", *pivot_args)
    for load_day in (nov(30), nov(31)):
        run("activity", "--load-day", load_day)
    for command in ("train", "score", "carousel"):
        run(command, *pivot_args)
    run("backtest", *pivot_args, "--weeks", 1)
    run("segments")
    run("feed", *loads_args, "--load-day", nov(26))
    run("enrich", *loads_args, *pivot_args, "--score")

    assert lake.audit("daily_runs").partition_dates() == [nov(30), nov(31)]
    assert lake.state("sliding_history").latest_version() == nov(31).toordinal()
    assert lake.product("daily_activity").applied() == [
        "built-through-2020-11-30",
        "load-2020-12-01",
    ]
    scored_df = lake.product("tap_scores").read()
    assert_same_rows(
        scored_df.drop("tap_probability"), lake.product("carousel_features").read()
    )
    for name in (
        "next_carousel",
        "tap_model_backtest",
        "user_segments",
        "scored_impressions_20201201",
    ):
        assert not lake.product(name).read().isEmpty()
