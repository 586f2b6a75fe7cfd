from itertools import count
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from slotwise.session import map_concurrently, create_isolated_session
from slotwise.storage.files import FileSystem
from slotwise.storage.lake import Lake
from slotwise.storage.scratch import get_scratch_root, stash, stashed, temporary_scratch
from slotwise.storage.table import Table
from tests.builders import list_data_files, make_df, nov, setting, stopping_at
from tests.compare import assert_same_rows, collect_rows

SCHEMA = "day date, k string, n long"
ROWS = [(nov(1), "a", 1), (nov(1), "a", 1), (nov(2), "b", 2), (None, None, 3)]


@pytest.fixture
def table(spark, lake) -> Table:
    table = lake.raw("things", "day")
    table.replace(make_df(spark, ROWS, SCHEMA))
    return table


def make_nth_call_predicate(n: int):
    call_counter = count(1)
    return lambda *_: next(call_counter) == n


def doubled(df):
    return df.withColumn("n", F.col("n") * 2)


def test_table_loads_by_name_and_is_readable_as_plain_parquet(spark, lake, table):
    loaded_table = lake.raw("things")
    assert (loaded_table.partition_by, loaded_table.partition_dates()) == (
        "day",
        [nov(1), nov(2)],
    )
    assert lake.table_names("raw") == ["things"]
    assert_same_rows(loaded_table.read(), ROWS)
    assert_same_rows(loaded_table.read([None, nov(2), nov(9)]), ROWS[2:])
    assert_same_rows(spark.read.parquet(table.path).select("day", "k", "n"), ROWS)


def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, table):
    table.replace_partitions(
        make_df(spark, [(nov(2), "new", 5), (nov(3), "new", 6)], SCHEMA),
        also=[nov(1), nov(2)],
    )
    assert_same_rows(
        table.read(), [(nov(2), "new", 5), (nov(3), "new", 6), (None, None, 3)]
    )


def test_replace_ignores_session_partition_overwrite_mode(spark, table):
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        table.replace(make_df(spark, ROWS[:1], SCHEMA))
    assert_same_rows(table.read(), ROWS[:1])
    assert not list_data_files(f"{table.path}.staging")


def test_failed_or_rejected_replace_preserves_existing_rows(spark, table):
    with pytest.raises(Exception, match="broken build"):
        table.replace(
            table.read().withColumn("k", F.raise_error("broken build").cast("string"))
        )
    assert not table.replace(
        make_df(spark, ROWS[:1], SCHEMA),
        approve=lambda staged_df: staged_df.count() > 1,
    )
    table.recover()
    assert_same_rows(table.read(), ROWS)


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="is laid out as"):
        table.append_once("other", make_df(spark, [(nov(1), 1)], "day date, k long"))


@pytest.mark.parametrize("move", range(1, 6), ids="stop at move {}".format)
def test_append_is_idempotent_after_interruption(spark, table, move):
    new_rows = [(nov(2), "c", 4), (nov(3), "d", 5)]
    with stopping_at(FileSystem, "move", make_nth_call_predicate(move)):
        table.append_once("more", make_df(spark, new_rows, SCHEMA))
    table.append_once("more", make_df(spark, new_rows, SCHEMA))
    assert not table.append_once("more", make_df(spark, new_rows, SCHEMA))
    assert_same_rows(table.read(), ROWS + new_rows)


@pytest.mark.parametrize("move", range(1, 4), ids="stop at move {}".format)
def test_rewrite_is_idempotent_after_interruption(table, move):
    untouched_files = list_data_files(f"{table.path}/day=2020-11-02")
    with stopping_at(FileSystem, "move", make_nth_call_predicate(move)):
        table.rewrite(doubled, [nov(1), None], change="double")
    table.rewrite(doubled, [nov(1), None], change="double")
    assert_same_rows(
        table.read(),
        [(nov(1), "a", 2), (nov(1), "a", 2), (nov(2), "b", 2), (None, None, 6)],
    )
    assert list_data_files(f"{table.path}/day=2020-11-02") == untouched_files


@pytest.mark.parametrize(
    ("partitions", "move"),
    [
        *((None, move) for move in range(1, 6)),
        *(([nov(1), None], move) for move in range(1, 7)),
    ],
)
def test_interrupted_write_is_atomic_for_readers(lake, table, partitions, move):
    new_rows = [
        (day, k, n if partitions and day not in partitions else 2 * n)
        for day, k, n in ROWS
    ]
    with stopping_at(FileSystem, "move", make_nth_call_predicate(move)):
        (
            table.rewrite(doubled, partitions)
            if partitions
            else table.replace(doubled(table.read()))
        )
    is_committed = move > (1 if partitions else 2)
    assert lake.table_names("raw") == ["things"]
    assert_same_rows(lake.raw("things").read(), new_rows if is_committed else ROWS)
    table.recover()
    assert_same_rows(table.read(), new_rows if is_committed else ROWS)


def test_replace_publishes_staged_files_and_retires_old_files(table):
    old_files = {file.name for file in list_data_files(table.path)}
    staged_files = set()
    table.replace(
        doubled(table.read()),
        lambda staged_df: not staged_files.update(
            Path(file).name for file in staged_df.inputFiles()
        ),
    )
    assert {file.name for file in list_data_files(table.path)} == staged_files
    assert {file.name for file in list_data_files(f"{table.path}.retired")} == old_files


def test_recover_restores_partition_corrupted_during_publish(table):
    with stopping_at(Table, "_publish"):
        table.rewrite(doubled, [nov(2)])
    for file in list_data_files(f"{table.path}/day=2020-11-02"):
        file.write_bytes(b"")
    table.recover()
    assert_same_rows(table.read([nov(2)]), [(nov(2), "b", 4)])


def test_upsert_matches_null_keys(spark, table):
    table.upsert(
        make_df(spark, [(None, None, 9), (nov(2), "c", 1), (nov(4), "d", 1)], SCHEMA),
        ["day", "k"],
    )
    assert_same_rows(
        table.read(), [*ROWS[:3], (None, None, 9), (nov(2), "c", 1), (nov(4), "d", 1)]
    )


def test_interrupted_snapshot_write_preserves_previous_version(spark, lake):
    snapshots = lake.state("counts")
    assert snapshots.latest_version() is None
    snapshots.write(7, spark.range(7))
    snapshots.write(8, spark.range(8))
    with stopping_at(FileSystem, "create_text"):
        snapshots.write(9, spark.range(9))
    assert snapshots.latest_version() == snapshots.read(8).count() == 8
    with pytest.raises(FileNotFoundError):
        snapshots.read(7)


@pytest.mark.parametrize(
    "name", ["", "raw-zone", "../prd", "1st", "prd\n", "dev; DROP", None]
)
def test_names_must_be_identifiers(spark, lake, name):
    with pytest.raises(ValueError, match="environment"):
        Lake(spark, lake.root, name)
    with pytest.raises(ValueError, match="table name"):
        lake.product(name)


def test_intermediate_results_are_written_to_shared_scratch_directory(spark):
    scratch_root = get_scratch_root(spark).removeprefix("file:")
    assert all(scratch_root in file for file in stash(spark.range(3)).inputFiles())
    with stashed(spark.range(3)) as df:
        files = [Path(file.removeprefix("file://")) for file in df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_concurrent_jobs_have_isolated_scratch_files(spark):
    both_started = Barrier(2, timeout=60)
    first_finished = Barrier(2, timeout=60)

    def run_job(finishes_last: bool) -> list[tuple] | None:
        with temporary_scratch(spark):
            (df,) = map_concurrently(spark, stash, [spark.range(2)])
            both_started.wait()
            if finishes_last:
                first_finished.wait()
                return sorted(collect_rows(df))
        assert not any(
            Path(file.removeprefix("file://")).exists() for file in df.inputFiles()
        )
        first_finished.wait()

    assert map_concurrently(spark, run_job, [False, True]) == [None, [(0,), (1,)]]


def test_isolated_session_inherits_config_without_modifying_parent(spark):
    session = create_isolated_session(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.maxRecordsPerFile": "7"},
    )
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
    assert session.conf.get("spark.sql.files.maxRecordsPerFile") == "7"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile", None) is None


def test_scratch_root_requires_checkpoint_directory_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_scratch_root(configured_session) == "hdfs:///shared/slotwise-app"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
