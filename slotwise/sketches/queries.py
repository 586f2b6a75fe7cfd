"""Predefined approximate queries backed by sketches."""

from pyspark.sql import DataFrame, SparkSession

from slotwise.dataset import Dataset, create_scratch_lake
from slotwise.sketches.audiences import (
    estimate_audience_overlap,
    reach,
    store_daily_audiences,
    estimate_rolling_reach,
)
from slotwise.sketches.distributions import estimate_amount_quantiles, heavy_users


def approx_offer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users who saw, tapped and paid, per offer and across all offers."""
    return reach(Dataset(spark, data_dir).events())


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each offer's trailing 7-day and 28-day reach using only the stored daily sketches."""
    return estimate_rolling_reach(
        store_daily_audiences(
            create_scratch_lake(spark), Dataset(spark, data_dir).events().prints
        )
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the combined reach and audience overlap for each pair of offers."""
    return estimate_audience_overlap(Dataset(spark, data_dir).events().prints)


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each offer's payment amounts."""
    return estimate_amount_quantiles(Dataset(spark, data_dir).events().pays)


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user IDs that account for a large share of each source's rows."""
    return heavy_users(Dataset(spark, data_dir).events())
