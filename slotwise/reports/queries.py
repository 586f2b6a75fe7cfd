"""Predefined report queries."""

from pyspark.sql import DataFrame, SparkSession

from slotwise.dataset import PERIODS, PIVOT, Dataset, create_scratch_lake
from slotwise.features.training import build_weighted_features
from slotwise.plans.build import build_training_table, refresh_dashboard
from slotwise.reports.dashboard import summarize
from slotwise.reports.history_features import (
    describe_features,
    stability,
    tap_rate_by_band,
)
from slotwise.reports.offers import compute_affinity, fatigue, funnel, weekly_trend
from slotwise.reports.users import active_users, retention


def feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, users and tap rate of the stored training table per offer and slot."""
    return summarize(
        build_training_table(
            create_scratch_lake(spark), PIVOT, Dataset(spark, folder).events()
        )
    )


def dashboard_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored dashboard metrics for every combination of day, offer and slot filters."""
    return refresh_dashboard(
        create_scratch_lake(spark),
        build_weighted_features(Dataset(spark, folder).events(), PERIODS),
    )


def tap_rate_by_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tap rate by value band for each history feature."""
    return tap_rate_by_band(
        build_weighted_features(Dataset(spark, folder).events(), PERIODS)
    )


def feature_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each history feature's summary statistics and correlation with the label."""
    return describe_features(
        build_weighted_features(Dataset(spark, folder).events(), PERIODS)
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each history feature has moved since the training table of the week before."""
    events = Dataset(spark, folder).events()
    return stability(
        build_weighted_features(events, PERIODS.previous()),
        build_weighted_features(events, PERIODS),
    )


def offer_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user conversion funnel from print to tap to payment, per day and offer."""
    return funnel(Dataset(spark, folder).events())


def offer_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Rank offers by weekly taps, with tap rates for the current and previous week."""
    return weekly_trend(Dataset(spark, folder).events())


def exposure_fatigue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each offer's tap rate by the number of days on which the user has seen it."""
    return fatigue(Dataset(spark, folder).events())


def offer_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of offers tapped by the same users."""
    return compute_affinity(Dataset(spark, folder).events().taps)


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact daily, trailing 7-day and trailing 28-day active user counts for prints, taps and payments."""
    return active_users(Dataset(spark, folder).events())


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count retained and tapping users per week, in cohorts defined by the week they first saw the carousel."""
    return retention(Dataset(spark, folder).events())
