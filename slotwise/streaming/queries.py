"""Predefined queries that replay the stored tables through a streaming job, restarting it partway through."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.dataset import PERIODS, PIVOT, Dataset, create_scratch_lake
from slotwise.events import Events
from slotwise.plans.raw import read_raw_records
from slotwise.plans.scoring import train_for_pivot
from slotwise.schemas import FILE_LISTING_SCHEMA, PAYS, PRINTS, TAPS
from slotwise.storage.lake import Lake
from slotwise.storage.scratch import new_scratch_path
from slotwise.streaming.enrichment import (
    enrich_impressions,
    score_impressions,
    store_history,
)
from slotwise.streaming.impressions import update_distinct_taps, update_labels
from slotwise.streaming.ingest import ingest_arrivals
from slotwise.streaming.loads import replay_loads
from slotwise.streaming.payment_pairs import update_payment_pairs
from slotwise.streaming.spells import update_spells
from slotwise.streaming.totals import (
    update_daily_counts,
    update_sliding_revenue,
    update_user_offer_totals,
)

NUM_REPLAY_RUNS = 2
INGEST_RESTART_DATE = "2020-11-16"


def _replay_job(
    job: Callable[[Lake, Events], DataFrame], lake: Lake, folder: str, *sources: str
) -> DataFrame:
    """Replay all loads of ``sources`` through ``job`` over several runs and return its final output."""
    tables = {name: Dataset(lake.spark, folder).table(name) for name in sources}
    replay_steps = replay_loads(
        lake.spark, tables, new_scratch_path(lake.spark, "loads"), NUM_REPLAY_RUNS
    )
    return [job(lake, streams) for streams in replay_steps][-1]


def stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count on-time prints and taps per day, offer and slot."""
    return _replay_job(
        update_daily_counts, create_scratch_lake(spark), folder, PRINTS, TAPS
    )


def stream_sliding_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate on-time payments and revenue per offer over a seven-day sliding window."""
    return _replay_job(update_sliding_revenue, create_scratch_lake(spark), folder, PAYS)


def stream_user_offer_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lifetime totals and latest activity per user and offer."""
    return _replay_job(
        update_user_offer_totals, create_scratch_lake(spark), folder, PRINTS, TAPS, PAYS
    )


def stream_label_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Label on-time prints with their on-time same-day taps."""
    return _replay_job(update_labels, create_scratch_lake(spark), folder, PRINTS, TAPS)


def stream_distinct_taps(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate on-time taps."""
    return _replay_job(update_distinct_taps, create_scratch_lake(spark), folder, TAPS)


def stream_attribute_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Join on-time payments to on-time same-day taps."""
    return _replay_job(
        update_payment_pairs, create_scratch_lake(spark), folder, TAPS, PAYS
    )


def stream_activity_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's activity sessions, both closed and open."""
    return _replay_job(update_spells, create_scratch_lake(spark), folder, PRINTS)


def stream_enrich_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the label week's prints with stored history features as they arrive."""
    lake = create_scratch_lake(spark)
    store_history(lake, Dataset(spark, folder).events(), PERIODS)
    return _replay_job(
        partial(enrich_impressions, periods=PERIODS), lake, folder, PRINTS
    )


def stream_score_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Score the label week's prints as they arrive, using a saved model trained on the previous week."""
    lake = create_scratch_lake(spark)
    events = Dataset(spark, folder).events()
    train_for_pivot(lake, PIVOT, events)
    store_history(lake, events, PERIODS)
    return _replay_job(
        partial(score_impressions, periods=PERIODS), lake, folder, PRINTS
    )
