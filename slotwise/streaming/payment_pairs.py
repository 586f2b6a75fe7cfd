"""Incrementally join streaming payments to streaming taps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.functions.nulls import all_not_null
from slotwise.functions.numbers import zero_if_null
from slotwise.operators.copies import COPY_COUNT_COLUMN, repeat_rows
from slotwise.operators.joins import is_hot_key, join_with_salting
from slotwise.operators.tally import is_source
from slotwise.operators.unions import union_all
from slotwise.schemas import (
    IMPRESSION_KEYS,
    USER_OFFER_KEYS,
    USER_OFFER_DAY_KEYS,
    PAYS,
    TAPS,
)
from slotwise.storage.lake import Lake
from slotwise.storage.scratch import stashed
from slotwise.streaming.loads import earliest_open_day, is_on_time
from slotwise.streaming.runner import Flow, batch_name, run_available_now


def update_payment_pairs(lake: Lake, streams: Events) -> DataFrame:
    """Append each pair of an on-time payment and an on-time same-day tap as soon as both have arrived.

    A stream-stream join would keep every row of a hot key in one state partition and write all its
    pairs from one task. Instead, row counts for the open days are kept as state between batches, and
    each batch appends the difference between the pairs produced by the current and previous counts.
    """
    event_log = (
        streams.log(TAPS, PAYS)
        .where(is_on_time() & all_not_null(USER_OFFER_KEYS))
        .withColumn(COPY_COUNT_COLUMN, F.lit(1))
    )
    table = lake.product("payment_pairs", "day")
    state = lake.state("payment_pairs_open_days")
    table.create(event_log.select(*USER_OFFER_DAY_KEYS, "position", "total").schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_counts = state.read(batch_id - 1) if batch_id else batch_df.limit(0)
        with stashed(_accumulate_counts(previous_counts, batch_df)) as event_counts:
            table.append_once(batch_name(batch_id), _build_new_pairs(event_counts))
            state.write(batch_id, _filter_open_days(event_counts).drop("n_earlier"))

    run_available_now(lake, Flow("payment_pairs", event_log, process_batch))
    return table.read()


def _accumulate_counts(previous_counts: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Count each distinct tap and payment: ``n_copies`` in total, and ``n_earlier`` before this batch."""
    return (
        union_all(
            [
                previous_counts.withColumn("n_earlier", F.col(COPY_COUNT_COLUMN)),
                batch_df,
            ]
        )
        .groupBy("source", *IMPRESSION_KEYS, "total")
        .agg(
            F.sum(COPY_COUNT_COLUMN).alias(COPY_COUNT_COLUMN),
            zero_if_null(F.sum("n_earlier")).alias("n_earlier"),
            F.max("load_day").alias("load_day"),
        )
    )


def _build_new_pairs(event_counts: DataFrame) -> DataFrame:
    pays = event_counts.where(is_source(PAYS)).select(
        *USER_OFFER_DAY_KEYS,
        "total",
        F.struct(COPY_COUNT_COLUMN, "n_earlier").alias("pays"),
    )
    taps = event_counts.where(is_source(TAPS)).select(
        *IMPRESSION_KEYS, F.struct(COPY_COUNT_COLUMN, "n_earlier").alias("taps")
    )
    n_new_pairs = F.expr(
        f"pays.{COPY_COUNT_COLUMN} * taps.{COPY_COUNT_COLUMN} - pays.n_earlier * taps.n_earlier"
    )
    pairs = join_with_salting(
        pays,
        taps,
        USER_OFFER_DAY_KEYS,
        is_hot_key(pays, USER_OFFER_DAY_KEYS),
        spread_by="total",
    )
    return repeat_rows(
        pairs.select(
            *USER_OFFER_DAY_KEYS,
            "position",
            "total",
            n_new_pairs.alias(COPY_COUNT_COLUMN),
        )
    )


def _filter_open_days(event_counts: DataFrame) -> DataFrame:
    """Keep the days that can still receive on-time rows from either source."""
    latest_load_days = event_counts.agg(
        *(F.max(F.when(is_source(name), F.col("load_day"))) for name in (TAPS, PAYS))
    ).first()
    return (
        event_counts
        if None in tuple(latest_load_days)
        else event_counts.where(
            F.col("day") >= earliest_open_day(min(latest_load_days))
        )
    )
