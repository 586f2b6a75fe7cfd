"""Backfill training tables for multiple pivot dates, with one partition per date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.features.pivots import build_weighted_features_by_pivot, batch_pivots
from slotwise.operators.copies import repeat_rows
from slotwise.operators.literals import create_literal_df
from slotwise.operators.unions import union_all
from slotwise.periods import Periods, date_range
from slotwise.quality.volumes import find_ready_pivots
from slotwise.schemas import PIVOT_TRAINING_SCHEMA, TRAINING_COLUMNS
from slotwise.storage.lake import Lake
from slotwise.storage.table import Table

BUILT, HELD = "built", "held"


def get_pivot_store(lake: Lake) -> Table:
    """Return the feature table partitioned by pivot date. Each partition uses all rows available at build time."""
    return lake.product("features_by_pivot", "pivot_date")


def store_pivots(
    table: Table, events: Events, pivots: Sequence[Periods], *, as_loaded: bool = False
) -> None:
    """Build features for ``pivots`` and overwrite their partitions one batch at a time, even if the result is empty.

    The rows are already evenly distributed and each batch has few pivots, so the write needs no extra shuffle.
    """
    for batch in batch_pivots(pivots):
        features_df = repeat_rows(
            build_weighted_features_by_pivot(events, batch, as_loaded=as_loaded)
        )
        table.replace_partitions(
            features_df, [periods.pivot for periods in batch], arranged=True
        )


def backfill(
    lake: Lake, first: date | str, last: date | str, events: Events | None = None
) -> DataFrame:
    """Build and write every pivot from ``first`` to ``last``, preserving other partitions, and return the new rows."""
    pivots = date_range(first, last)
    table = get_pivot_store(lake)
    store_pivots(
        table, events or Events.from_lake(lake), [Periods(pivot) for pivot in pivots]
    )
    return table.read(pivots)


def catch_up(
    lake: Lake, first: date | str, last: date | str, events: Events | None = None
) -> DataFrame:
    """Run the missed daily builds from ``first`` to ``last``, each using the rows loaded as of its run date.

    A run is held, and publishes nothing, if any source had an empty day in the lookback window as of that
    date. Built runs are written to the product table ``daily_features``, and all run statuses to the audit
    table ``daily_runs``. Subsequent calls skip built runs and retry held ones.

    Returns the training rows of the built runs and one placeholder row per held run, with their ``status``.
    """
    dates = date_range(first, last)
    events = events or Events.from_lake(lake)
    features_table = lake.product("daily_features", "pivot_date")
    runs_table = lake.audit("daily_runs", "pivot_date")
    features_table.create(PIVOT_TRAINING_SCHEMA)
    built_dates = (
        {
            run.pivot_date
            for run in runs_table.read(dates).collect()
            if run.status == BUILT
        }
        if runs_table.exists()
        else set()
    )

    for batch in batch_pivots(
        [Periods(pivot) for pivot in dates if pivot not in built_dates]
    ):
        ready_pivots = find_ready_pivots(events, batch)
        store_pivots(features_table, events, ready_pivots, as_loaded=True)
        statuses = [
            (periods.pivot, BUILT if periods in ready_pivots else HELD)
            for periods in batch
        ]
        runs_table.replace_partitions(
            create_literal_df(lake.spark, statuses, "pivot_date date, status string")
        )
        built_dates |= {periods.pivot for periods in ready_pivots}

    published_df = features_table.read(built_dates).withColumn("status", F.lit(BUILT))
    held_df = runs_table.read(dates).where(F.col("status") == HELD)
    return union_all([published_df, held_df]).select(
        "pivot_date", "status", *TRAINING_COLUMNS
    )
