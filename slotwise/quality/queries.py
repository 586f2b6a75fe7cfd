"""Predefined data quality queries for the event tables."""

from pyspark.sql import DataFrame, SparkSession

from slotwise.dataset import PERIODS, Dataset
from slotwise.events import flatten_events
from slotwise.quality.profile import profile_sources, spelling_variants
from slotwise.quality.repeats import diff_reloads, repeated_rows
from slotwise.quality.traffic import suspect_users, unmatched_taps
from slotwise.quality.training import fan_out_by_offer, labels_by_wait
from slotwise.quality.volumes import arrival_lags, readiness, volume_anomalies


def source_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and readiness flag for each source and lookback day, as of the pivot date."""
    return readiness(Dataset(spark, folder).events(), PERIODS)


def daily_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each lookback day's volume with the median of the preceding two weeks."""
    return volume_anomalies(Dataset(spark, folder).events(), PERIODS)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report ingestion lag in days, which indicates how long a build should wait for late-arriving data."""
    return arrival_lags(Dataset(spark, folder).events())


def raw_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each source column: nulls, distinct values, range and most frequent value."""
    return profile_sources(Dataset(spark, folder).events())


def offer_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find spelling variants of the same offer code, which split the offer's history across keys."""
    return spelling_variants(Dataset(spark, folder).events())


def repeated_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate and redelivered rows per source and day."""
    return repeated_rows(Dataset(spark, folder).events())


def reload_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tap rows that would be added, removed or change in count if the reloads were applied."""
    dataset = Dataset(spark, folder)
    return diff_reloads(
        dataset.events().taps, flatten_events(dataset.table("tap_reloads"))
    )


def orphan_taps(spark: SparkSession, folder: str) -> DataFrame:
    """Return taps with no matching print, along with the likely cause."""
    return unmatched_taps(Dataset(spark, folder).events())


def abnormal_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely shared IDs and bots, whose traffic would distort tap rates."""
    return suspect_users(Dataset(spark, folder).events())


def join_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per offer, how far repeated taps inflate the training table."""
    return fan_out_by_offer(Dataset(spark, folder).events(), PERIODS)


def late_label_report(spark: SparkSession, folder: str) -> DataFrame:
    """The prints that the training table would lack or mislabel if it were built up to a week after the pivot."""
    return labels_by_wait(Dataset(spark, folder).events(), PERIODS)
