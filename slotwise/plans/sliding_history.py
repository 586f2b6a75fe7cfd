"""Sliding-window history counts, updated incrementally one day at a time."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.features.history import count_events_by_slot
from slotwise.functions.dates import in_date_range
from slotwise.functions.nulls import all_not_null
from slotwise.operators.tally import is_source
from slotwise.periods import Periods, as_date, date_range
from slotwise.schemas import PRINTS, SLOT_KEYS, SLOT_HISTORY_COLUMNS, TAPS
from slotwise.storage.lake import Lake

logger = logging.getLogger(__name__)

STATE_TABLE = "sliding_history"


def slide_history(
    lake: Lake,
    pivot: date | str,
    events: Events | None = None,
    *,
    recount: bool = False,
) -> DataFrame:
    """Advance the stored print and tap counts per user, offer and slot to ``pivot``, and return them.

    The first call aggregates the full history window. Later calls advance one day at a time, aggregating
    only the days entering and leaving the window and any late-arriving rows. Each step is checkpointed with
    its pivot and load watermark, so an interrupted run resumes without double counting.

    Row counts per source, day and load are also stored. If they no longer match the tables,
    because a day was reloaded or a delivery withdrawn, the window is fully recomputed.
    """
    target_periods = Periods(pivot)
    events = events or Events.from_lake(lake)
    state = lake.state(STATE_TABLE)
    version = state.latest_version()
    checkpoint = None if version is None else state.facts(version)
    daily_periods = [
        Periods(day)
        for day in date_range(
            checkpoint["pivot"] if checkpoint else target_periods.pivot,
            target_periods.pivot,
        )
    ]

    events_df = events.log(PRINTS, TAPS).where(
        in_date_range(
            F.col("day"), daily_periods[0].history_start, target_periods.label_start
        )
    )
    load_sizes = sorted(
        events_df.groupBy("source", "day", "load_day").count().collect()
    )
    last_load_day = max(
        (row.load_day for row in load_sizes), default=target_periods.history_start
    )
    events = events.loaded_by(last_load_day)

    def write_checkpoint(version: int, periods: Periods, counts_df: DataFrame) -> None:
        metadata = {
            "pivot": str(periods.pivot),
            "last_load": str(last_load_day),
            "sizes": _serialize_load_sizes(load_sizes, periods, last_load_day),
        }
        state.write(version, counts_df, metadata)

    if (
        recount
        or not checkpoint
        or checkpoint["sizes"]
        != _serialize_load_sizes(
            load_sizes, daily_periods[0], as_date(checkpoint["last_load"])
        )
    ):
        logger.info("counting the whole history of %s", target_periods.pivot)
        version = version + 1 if checkpoint else target_periods.pivot.toordinal()
        write_checkpoint(
            version,
            target_periods,
            count_events_by_slot(events.where(target_periods.in_history())),
        )
        return state.read(version)

    watermark = as_date(checkpoint["last_load"])
    late_only_steps = (
        [(target_periods, target_periods)] if last_load_day > watermark else []
    )
    for old_periods, new_periods in (
        list(zip(daily_periods, daily_periods[1:])) or late_only_steps
    ):
        write_checkpoint(
            version + 1,
            new_periods,
            advance_window(
                state.read(version), events, old_periods, new_periods, watermark
            ),
        )
        version, watermark = version + 1, last_load_day
    return state.read(version)


def recompute_history(lake: Lake, changed_days: Sequence[date]) -> None:
    """Fully recompute the stored history counts if they exist and their window contains a changed day."""
    state = lake.state(STATE_TABLE)
    if (version := state.latest_version()) is not None:
        periods = Periods(state.facts(version)["pivot"])
        if any(
            periods.history_start <= day < periods.label_start for day in changed_days
        ):
            slide_history(lake, periods.pivot, recount=True)


def advance_window(
    counts_df: DataFrame,
    events: Events,
    old_periods: Periods,
    new_periods: Periods,
    watermark: date,
) -> DataFrame:
    """Advance the counts for ``old_periods``, which include loads through ``watermark``, to ``new_periods``.

    Keys whose counts all reach zero are dropped. Entering, late and expired rows use separate scans to allow pruning.
    """
    events_df = events.log(PRINTS, TAPS)
    is_late = F.col("load_day") > watermark
    entering_df = events_df.where(new_periods.in_history() & ~old_periods.in_history())
    late_df = events_df.where(
        new_periods.in_history() & old_periods.in_history() & is_late
    )
    expired_df = events_df.where(
        old_periods.in_history() & ~new_periods.in_history() & ~is_late
    )

    def build_deltas(df: DataFrame, sign: int) -> DataFrame:
        delta_columns = (
            F.when(is_source(source), sign).otherwise(0).cast("long")
            for source in (PRINTS, TAPS)
        )
        return df.where(all_not_null(SLOT_KEYS)).select(*SLOT_KEYS, *delta_columns)

    return (
        counts_df.union(build_deltas(entering_df.union(late_df), 1))
        .union(build_deltas(expired_df, -1))
        .groupBy(*SLOT_KEYS)
        .agg(*(F.sum(column).alias(column) for column in SLOT_HISTORY_COLUMNS))
        .where(F.greatest(*SLOT_HISTORY_COLUMNS) > 0)
    )


def _serialize_load_sizes(
    load_sizes: Sequence[Row], periods: Periods, last_load_day: date
) -> list[str]:
    history_sizes = (
        row
        for row in load_sizes
        if periods.history_start <= row.day < periods.label_start
    )
    return [
        " ".join(map(str, row))
        for row in history_sizes
        if row.load_day <= last_load_day
    ]
