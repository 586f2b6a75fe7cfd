"""Bringing a stored training table up to date with rows that arrived after it was built."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.features.training import build_weighted_features
from slotwise.operators.copies import COPY_COUNT_COLUMN, count_copies, repeat_rows
from slotwise.operators.joins import broadcast_if_small, semi_join, anti_join
from slotwise.operators.unions import union_all
from slotwise.periods import Periods, as_date
from slotwise.plans.build import TRAINING_TABLE, get_build_pivot
from slotwise.schemas import (
    HISTORY_COLUMNS,
    IMPRESSION_KEYS,
    LABEL_COLUMN,
    USER_OFFER_KEYS,
)
from slotwise.storage.lake import Lake
from slotwise.storage.scratch import stash
from slotwise.storage.table import get_partition_values

_VALUE_COLUMNS = [LABEL_COLUMN, *HISTORY_COLUMNS, COPY_COUNT_COLUMN]


def merge_late_events(
    lake: Lake, pivot: date | str, built_on: date | str, events: Events | None = None
) -> DataFrame:
    """Merge the rows loaded after ``built_on`` into the stored training table of ``pivot``.

    An event bears only on the training rows of its own user and offer, so only the pairs with a late
    row are taken anew. They are recomputed, not incremented, which is why merging the same rows twice
    changes nothing. New rows are appended, and only the files that hold an updated row are rewritten.

    Returns each distinct row of the final table with its ``n_copies`` and its ``change``:
    inserted, updated or unchanged.
    """
    periods = Periods(pivot)
    built_on = as_date(built_on, "build date")
    table = lake.product(TRAINING_TABLE).sized()
    table.recover()
    existing_df = count_copies(table.read())
    if get_build_pivot(table) != periods.pivot:
        raise ValueError(
            f"{table.path} was built for the pivot {get_build_pivot(table)}, not for {periods.pivot}"
        )
    merged_df = stash(
        _upsert_rows(
            existing_df,
            _rebuild_late_pair_rows(
                events or Events.from_lake(lake), periods, built_on
            ),
        )
    )
    changed_df = merged_df.where(F.col("change") != "unchanged")
    if not changed_df.isEmpty():
        updated_keys_df = broadcast_if_small(
            changed_df.where(F.col("change") == "updated").select(*IMPRESSION_KEYS)
        )
        file_index_df = (
            table.read_with_files().select(*IMPRESSION_KEYS, "file").distinct()
        )
        affected_files = get_partition_values(
            semi_join(file_index_df, updated_keys_df, IMPRESSION_KEYS), "file"
        )
        unchanged_df = anti_join(
            count_copies(table.read_files(affected_files)),
            updated_keys_df,
            IMPRESSION_KEYS,
        )
        table.replace_files(
            affected_files,
            repeat_rows(unchanged_df.unionByName(changed_df.drop("change"))),
        )
    return merged_df


def _rebuild_late_pair_rows(
    events: Events, periods: Periods, built_on: date
) -> DataFrame:
    """Rebuild rows for user-offer pairs with late events, aggregating before the join to avoid hot-key skew."""
    late_events_df = events.log().where(
        periods.in_lookback() & (F.col("load_day") > built_on)
    )
    return semi_join(
        build_weighted_features(events, periods),
        late_events_df.select(*USER_OFFER_KEYS).distinct(),
        USER_OFFER_KEYS,
    )


def _upsert_rows(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert incoming rows into existing ones. Uses a group-by because, unlike an equi-join, it matches null keys."""
    prefixed_dfs = [
        existing_df.select(
            *IMPRESSION_KEYS,
            *(F.col(name).alias(f"old_{name}") for name in _VALUE_COLUMNS),
        ),
        incoming_df.select(
            *IMPRESSION_KEYS,
            *(F.col(name).alias(f"new_{name}") for name in _VALUE_COLUMNS),
        ),
    ]
    old_values, new_values = (
        F.struct(*(F.max(f"{side}_{name}").alias(name) for name in _VALUE_COLUMNS))
        for side in ("old", "new")
    )
    has_existing, has_incoming = (
        F.col(side)[COPY_COUNT_COLUMN].isNotNull() for side in ("old", "new")
    )
    is_changed = has_incoming & (F.col("old") != F.col("new"))
    change_type = (
        F.when(~has_existing, "inserted")
        .when(is_changed, "updated")
        .otherwise("unchanged")
    )
    return (
        union_all(prefixed_dfs)
        .groupBy(*IMPRESSION_KEYS)
        .agg(old_values.alias("old"), new_values.alias("new"))
        .withColumn("final", F.when(has_incoming, F.col("new")).otherwise(F.col("old")))
        .select(*IMPRESSION_KEYS, "final.*", change_type.alias("change"))
    )
