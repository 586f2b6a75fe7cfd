"""Predefined queries that run a job in a scratch lake and return its stored output."""

from dataclasses import replace
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.dataset import PERIODS, PIVOT, Dataset, create_scratch_lake
from slotwise.events import flatten_events
from slotwise.operators.literals import create_literal_df
from slotwise.operators.unions import union_all
from slotwise.periods import Periods, date_range
from slotwise.plans.backfill import backfill, catch_up, get_pivot_store, store_pivots
from slotwise.plans.build import (
    CHECKS_TABLE,
    build_and_publish_training_table,
    build_training_table,
    ingest_and_build,
)
from slotwise.plans.compaction import append_loads, compact_days
from slotwise.plans.daily_activity import (
    get_activity_table,
    build_activity,
    merge_activity,
)
from slotwise.plans.late_rows import merge_late_events
from slotwise.plans.raw import (
    apply_reloads,
    read_raw_records,
    rebuild_affected_pivots,
    store_raw,
)
from slotwise.plans.sliding_history import slide_history
from slotwise.plans.user_sql import (
    BUNDLED_STATEMENTS,
    ProductJob,
    build_from_sql,
    run_product_jobs,
)
from slotwise.schemas import PRINTS, SOURCES, TAPS, TRAINING_COLUMNS
from slotwise.session import map_concurrently
from slotwise.storage.table import get_partition_values

ENVIRONMENTS = ("dev", "uat", "prd")
DAY, WEEK = timedelta(days=1), timedelta(weeks=1)


def stored_taps_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw taps table twice and return its daily row counts. The write is idempotent."""
    lake = create_scratch_lake(spark)
    for _ in range(2):
        store_raw(lake, {TAPS: Dataset(spark, folder).table(TAPS)})
    return lake.raw(TAPS).read().groupBy("day").agg(F.count("*").alias("n_rows"))


def carousel_features(spark: SparkSession, folder: str) -> DataFrame:
    """The training table, built and read back from the product zone."""
    return build_training_table(
        create_scratch_lake(spark), PIVOT, Dataset(spark, folder).events()
    )


def replaced_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training table after two consecutive daily builds. The second fully overwrites the first."""
    lake = create_scratch_lake(spark)
    events = Dataset(spark, folder).events()
    build_training_table(lake, PIVOT - DAY, events)
    return build_training_table(lake, PIVOT, events)


def validate_features(spark: SparkSession, folder: str) -> DataFrame:
    """The stored results of the checks that a new training table passes before it is published."""
    lake = create_scratch_lake(spark)
    build_and_publish_training_table(lake, PIVOT, Dataset(spark, folder).events())
    return lake.audit(CHECKS_TABLE).read()


def parameterized_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The training table of the week before, built in the development environment from its SQL file."""
    lake = create_scratch_lake(spark, "dev")
    dataset = Dataset(spark, folder)
    store_raw(lake, {source: dataset.table(source) for source in SOURCES})
    return build_from_sql(
        lake,
        "carousel_features",
        {"pivot_date": str(PIVOT - WEEK), "environment": "dev"},
    )


def chained_product_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Past payers who tapped without paying, found by a SQL job that reads the training table another one stored."""
    lake = create_scratch_lake(spark, "uat")
    dataset = Dataset(spark, folder)
    store_raw(lake, {source: dataset.table(source) for source in SOURCES})
    run_product_jobs(lake, map(ProductJob.from_file, BUNDLED_STATEMENTS.glob("*.json")))
    return lake.product("unpaid_taps").read()


def backfill_features(spark: SparkSession, folder: str) -> DataFrame:
    """The training tables of the ten pivots up to the usual one."""
    return backfill(
        create_scratch_lake(spark),
        PIVOT - 9 * DAY,
        PIVOT,
        Dataset(spark, folder).events(),
    )


def daily_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Catch up a week of daily runs around the pivot, building or holding each based on data loaded by its date."""
    return catch_up(
        create_scratch_lake(spark),
        PIVOT - 4 * DAY,
        PIVOT + 2 * DAY,
        Dataset(spark, folder).events(),
    )


def reload_days(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the partitions of reloaded days and return the raw taps table."""
    lake = create_scratch_lake(spark)
    dataset = Dataset(spark, folder)
    store_raw(lake, {TAPS: dataset.table(TAPS)})
    apply_reloads(lake, TAPS, dataset.table("tap_reloads"))
    return flatten_events(lake.raw(TAPS).read())


def rebuild_after_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Four weekly training tables after the taps are corrected and the pivots that depend on them rebuilt."""
    lake = create_scratch_lake(spark)
    dataset = Dataset(spark, folder)
    store_pivots(
        get_pivot_store(lake),
        dataset.events(),
        [Periods(PIVOT - weeks_back * WEEK) for weeks_back in range(4)],
    )
    store_raw(lake, {TAPS: dataset.table(TAPS)})
    reloaded_days = apply_reloads(lake, TAPS, dataset.table("tap_reloads"))
    corrected_events = replace(
        dataset.events(), taps=flatten_events(lake.raw(TAPS).read())
    )
    was_rebuilt = F.col("pivot_date").isin(
        rebuild_affected_pivots(lake, reloaded_days, corrected_events)
    )
    return (
        get_pivot_store(lake)
        .read()
        .select("pivot_date", was_rebuilt.alias("was_rebuilt"), *TRAINING_COLUMNS)
    )


def merge_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Merge late-arriving rows into the training table built on the pivot date and return the changes."""
    lake = create_scratch_lake(spark)
    events = Dataset(spark, folder).events()
    build_training_table(lake, PIVOT, events.loaded_by(PIVOT))
    return merge_late_events(lake, PIVOT, built_on=PIVOT, events=events)


def slide_history_window(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pivot's history counts by advancing the previous week's window one day at a time."""
    lake = create_scratch_lake(spark)
    events = Dataset(spark, folder).events()
    slide_history(lake, PIVOT - WEEK, events)
    return slide_history(lake, PIVOT, events)


def merge_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Build daily activity as of four days after the pivot, then merge each later load and replay the last one."""
    lake = create_scratch_lake(spark)
    events = Dataset(spark, folder).events()
    built_on = PIVOT + 4 * DAY
    build_activity(lake, built_on, events)
    pending_load_days = sorted(
        get_partition_values(
            events.log().where(F.col("load_day") > built_on), "load_day"
        )
    )
    for load_day in pending_load_days + pending_load_days[-1:]:
        merge_activity(lake, load_day, events)
    return get_activity_table(lake).read()


def compact_raw_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the raw prints table and return per-partition statistics, with file counts before and after."""
    table = create_scratch_lake(spark).raw(PRINTS, "day")
    append_loads(table, Dataset(spark, folder).table(PRINTS))
    file_stats_df = compact_days(table).withColumnRenamed("day", "files_day")
    row_stats_df = (
        table.read()
        .groupBy("day")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("load_day").alias("n_loads"),
        )
    )
    return row_stats_df.join(
        file_stats_df, F.col("day").eqNullSafe(F.col("files_day"))
    ).drop("files_day")
