"""Maintain a table of activity per day, user and offer, updated incrementally one load at a time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.functions.numbers import sum_amount
from slotwise.operators.tally import aggregate_events
from slotwise.periods import as_date
from slotwise.schemas import USER_OFFER_KEYS, SOURCES
from slotwise.storage.lake import Lake
from slotwise.storage.scratch import stashed
from slotwise.storage.table import Table

_KEYS = ["day", *USER_OFFER_KEYS]
_BUILT_THROUGH, _LOAD = "built-through-", "load-"


def get_activity_table(lake: Lake) -> Table:
    """Return the product table that stores :func:`daily_activity`, partitioned by day."""
    return lake.product("daily_activity", "day")


def daily_activity(events: Events) -> DataFrame:
    """Aggregate prints, taps and payments per day, user and offer, with the latest contributing load day."""
    return aggregate_events(
        events.log(), _KEYS, F.max("load_day").alias("last_load_day")
    )


def build_activity(
    lake: Lake, last_load_day: date | str, events: Events | None = None
) -> None:
    """Fully rebuild the table from the loads up to and including ``last_load_day``."""
    last_load_day = as_date(last_load_day, "last load day")
    table = get_activity_table(lake)
    table.replace(
        daily_activity((events or Events.from_lake(lake)).loaded_by(last_load_day))
    )
    table.mark_applied(f"{_BUILT_THROUGH}{last_load_day}")


def merge_activity(
    lake: Lake, load_day: date | str, events: Events | None = None
) -> bool:
    """Merge one load into the table, rewriting only the affected partitions and re-aggregating only the affected keys.

    Returns ``False`` and makes no changes if the load is empty or has already been applied.
    """
    load_day = as_date(load_day, "load day")
    table = get_activity_table(lake).sized()
    table.recover()
    build_cutoffs = _get_applied_dates(table, _BUILT_THROUGH)
    if not build_cutoffs:
        raise FileNotFoundError(f"build {table.path} before merging loads into it")
    change_id = f"{_LOAD}{load_day}"
    if load_day <= build_cutoffs[0] or table.has_applied(change_id):
        return False
    new_events = (events or Events.from_lake(lake)).where(F.col("load_day") == load_day)
    with stashed(daily_activity(new_events)) as incoming_df:
        return table.merge(incoming_df, _KEYS, _added, change=change_id)


def recompute_activity(lake: Lake, days: list[date]) -> None:
    """Recompute ``days`` from the loads already applied to the table. Other loads are included once they are merged."""
    table = get_activity_table(lake)
    table.recover()
    if build_cutoffs := _get_applied_dates(table, _BUILT_THROUGH):
        is_merged = (F.col("load_day") <= build_cutoffs[0]) | F.col("load_day").isin(
            _get_applied_dates(table, _LOAD)
        )
        events = Events.from_lake(lake).where(F.col("day").isin(days) & is_merged)
        table.replace_partitions(daily_activity(events), days)


def _get_applied_dates(table: Table, prefix: str) -> list[date]:
    return [
        as_date(marker.removeprefix(prefix))
        for marker in table.applied()
        if marker.startswith(prefix)
    ]


def _added(existing_df: DataFrame, arrived: DataFrame) -> DataFrame:
    return (
        existing_df.unionByName(arrived)
        .groupBy(*_KEYS)
        .agg(
            *(F.sum(f"n_{source}").alias(f"n_{source}") for source in SOURCES),
            sum_amount("sum_pays").alias("sum_pays"),
            F.max("last_load_day").alias("last_load_day"),
        )
    )
