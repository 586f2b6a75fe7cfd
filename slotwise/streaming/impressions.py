"""Streaming jobs that label prints and deduplicate taps.

A stream-stream join and ``dropDuplicates`` would both shuffle every duplicate of a row to one task.
These jobs aggregate instead, which combines duplicates before the shuffle and keeps one state entry
per impression until the watermark passes its day.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.features.training import label
from slotwise.operators.copies import COPY_COUNT_COLUMN, repeat_rows
from slotwise.operators.tally import aggregate_events
from slotwise.operators.unions import union_all
from slotwise.schemas import IMPRESSION_KEYS, LABEL_COLUMN, PRINTS, TAPS
from slotwise.session import get_session_for_size
from slotwise.storage.lake import Lake
from slotwise.storage.table import in_partitions, get_partition_values
from slotwise.streaming.loads import (
    EVENT_TIME,
    is_on_time,
    filter_on_time_with_watermark,
)
from slotwise.streaming.runner import UPDATE, Flow, append_flow, run_available_now


def update_labels(lake: Lake, streams: Events) -> DataFrame:
    """Label on-time prints with their on-time same-day taps, regardless of arrival order.

    A print is written as untapped immediately and updated if a tap arrives later. Only existing day
    partitions are re-aggregated; rows for a new day are written directly.
    """
    event_counts = aggregate_events(
        filter_on_time_with_watermark(streams).log(PRINTS, TAPS),
        [EVENT_TIME, *IMPRESSION_KEYS],
    )
    labelled_df = label(event_counts).select(
        *IMPRESSION_KEYS, LABEL_COLUMN, COPY_COUNT_COLUMN
    )
    table = lake.product("labelled_impressions", "day")
    table.create(labelled_df.drop(COPY_COUNT_COLUMN).schema)

    def upsert_labels(batch_df: DataFrame, _: int) -> None:
        if days := get_partition_values(batch_df, "day"):
            table.recover()
            partition_exists = in_partitions("day", table.partition_dates())
            inserts = repeat_rows(batch_df.where(~partition_exists))
            updates = batch_df.where(partition_exists)
            table.sized().rewrite(
                lambda df: _relabelled(df, updates).unionByName(inserts),
                days,
                arranged=True,
            )

    tuned_lake = replace(
        lake, spark=get_session_for_size(lake.spark, table.stored_bytes())
    )
    run_available_now(
        tuned_lake, Flow("labelled_impressions", labelled_df, upsert_labels, UPDATE)
    )
    return table.read()


def _relabelled(existing_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the labels and copy counts in ``updates`` into the existing rows. A label never decreases."""
    n_copies = F.coalesce(F.max(COPY_COUNT_COLUMN), F.count("*"))
    merged_df = (
        union_all([existing_df, updates])
        .groupBy(*IMPRESSION_KEYS)
        .agg(F.max(LABEL_COLUMN).alias(LABEL_COLUMN), n_copies.alias(COPY_COUNT_COLUMN))
    )
    return repeat_rows(merged_df)


def update_distinct_taps(lake: Lake, streams: Events) -> DataFrame:
    """Deduplicate and append on-time taps; all other taps go to ``distinct_taps_untimely``.

    In a stream, ``current_timestamp`` is the batch timestamp and is unchanged when the batch is replayed.
    A tap is new if its earliest and latest batch timestamps are equal.
    """
    new_taps = (
        filter_on_time_with_watermark(streams)
        .taps.withColumn("batch_time", F.current_timestamp())
        .groupBy(EVENT_TIME, *IMPRESSION_KEYS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .select(*IMPRESSION_KEYS)
    )
    rejected_taps = streams.taps.where(~is_on_time())
    table = lake.product("distinct_taps", "day")
    run_available_now(
        lake,
        append_flow(new_taps, table, UPDATE),
        append_flow(rejected_taps, lake.audit("distinct_taps_untimely")),
    )
    return table.read()
