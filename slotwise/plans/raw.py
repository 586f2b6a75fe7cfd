"""Write raw tables partitioned by day, and apply reloads when a source redelivers a day."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.events import Events, flatten_events
from slotwise.operators.unions import union_all
from slotwise.periods import Periods
from slotwise.plans.backfill import get_pivot_store, store_pivots
from slotwise.plans.build import TRAINING_TABLE, build_training_table, get_build_pivot
from slotwise.plans.daily_activity import recompute_activity
from slotwise.plans.sliding_history import recompute_history
from slotwise.quality.repeats import diff_reloads
from slotwise.schemas import DAY_COLUMNS, DELIVERY_ID_COLUMN, PRINTS, TAPS
from slotwise.session import map_concurrently
from slotwise.sources.reloads import get_latest_reloads
from slotwise.storage.lake import Lake


def store_raw(lake: Lake, source_dfs: Mapping[str, DataFrame]) -> None:
    """Write already typed prints, taps or pays to the raw tables, overwriting the day partitions they cover."""

    def write_source(source: str) -> None:
        lake.raw(source, DAY_COLUMNS[source]).replace_partitions(source_dfs[source])

    map_concurrently(lake.spark, write_source, source_dfs)


def read_raw_records(lake: Lake) -> DataFrame:
    """Read the three raw tables with a common schema: ``position`` is null for payments, ``total`` for the others."""
    return (
        Events.from_lake(lake)
        .log()
        .select("source", "day", "user_id", "value_prop", "position", "total")
    )


def preview_reloads(lake: Lake, source: str, reloads_df: DataFrame) -> DataFrame:
    """Write the diff of a prints or taps reload to the audit table ``<source>_reload_differences`` and return it."""
    if source not in (PRINTS, TAPS):
        raise ValueError(
            f"only reloads of {PRINTS} and {TAPS} can be previewed, not of {source}"
        )
    diff_table = lake.audit(f"{source}_reload_differences")
    existing_df = lake.raw(source).read().drop(DELIVERY_ID_COLUMN)
    diff_table.replace(
        diff_reloads(flatten_events(existing_df), flatten_events(reloads_df))
    )
    return diff_table.read()


def apply_reloads(lake: Lake, source: str, reloads_df: DataFrame) -> list[date]:
    """Overwrite or add the reloaded day partitions of a raw table, and return their dates.

    Each reload fully supersedes earlier ones for that day, so only the latest is written. No other
    partition is read or modified. Rows with a null day are rejected and written to the audit table
    ``<source>_rejected_reloads``.
    """
    table = lake.raw(source, DAY_COLUMNS.get(source))
    partition_column = table.partition_by
    lake.audit(f"{source}_rejected_reloads", "load_day").replace_partitions(
        reloads_df.where(F.col(partition_column).isNull())
    )
    reloaded_days, latest_df = get_latest_reloads(reloads_df, partition_column)
    schema_df = table.read([])
    table.replace_partitions(
        union_all([schema_df, latest_df]).select(schema_df.columns)
    )
    return reloaded_days


def rebuild_affected_pivots(
    lake: Lake, changed_days: list[date], events: Events | None = None
) -> list[date]:
    """Rebuild only the stored pivots whose lookback window contains a changed day, and return their dates."""
    pivot_store = get_pivot_store(lake)
    pivot_store.recover()
    affected_periods = [
        Periods(pivot)
        for pivot in pivot_store.partition_dates()
        if _lookback_contains_any(pivot, changed_days)
    ]
    store_pivots(pivot_store, events or Events.from_lake(lake), affected_periods)
    return [periods.pivot for periods in affected_periods]


def refresh_products(lake: Lake, changed_days: list[date]) -> None:
    """Correct what was built from days that have changed: training tables, daily activity and history counts."""
    rebuild_affected_pivots(lake, changed_days)
    lake.product(TRAINING_TABLE).recover()
    pivot = get_build_pivot(lake.product(TRAINING_TABLE))
    if pivot and _lookback_contains_any(pivot, changed_days):
        build_training_table(lake, pivot)
    recompute_activity(lake, changed_days)
    recompute_history(lake, changed_days)


def _lookback_contains_any(pivot: date, days: list[date]) -> bool:
    return any(Periods(pivot).history_start <= day < pivot for day in days)
