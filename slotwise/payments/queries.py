"""Predefined payment queries."""

from pyspark.sql import DataFrame, SparkSession

from slotwise.dataset import PERIODS, PIVOT, Dataset
from slotwise.payments.attribution import (
    credit_all_taps,
    credit_last_tap,
    revenue_by_channel,
    join_same_day_taps,
)
from slotwise.payments.experiment import estimate_holdout_effects
from slotwise.payments.payers import (
    compute_conversion_curves,
    get_top_payers,
    compute_rfm_scores,
)
from slotwise.payments.uplift import payment_uplift


def attribute_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Join each payment to every tap with the same user, offer and day."""
    events = Dataset(spark, folder).events()
    return join_same_day_taps(events.pays, events.taps)


def attributed_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue per offer and channel: tapped, shown without a tap, or unexposed."""
    return revenue_by_channel(Dataset(spark, folder).events())


def last_tap_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return every payment with the user's latest tap on the offer within a 7-day attribution window."""
    return credit_last_tap(Dataset(spark, folder).events())


def shared_tap_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments and revenue per offer and position, attributed evenly to taps within a 7-day window."""
    return credit_all_taps(Dataset(spark, folder).events())


def time_to_first_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each offer's conversion curve from first tap to first payment."""
    return compute_conversion_curves(Dataset(spark, folder).events(), PIVOT)


def top_payers_per_offer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each offer's top ten payers by amount, with their share of its revenue."""
    return get_top_payers(Dataset(spark, folder).events().pays)


def payer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payer's recency, frequency and monetary (RFM) scores, from 1 to 5."""
    return compute_rfm_scores(Dataset(spark, folder).events().pays, PIVOT)


def carousel_payment_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the incremental payments from showing each offer in the week before the pivot date."""
    return payment_uplift(Dataset(spark, folder).events(), PERIODS)


def holdout_experiment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the carousel's effect on payments, revenue and payer rate relative to the holdout group."""
    return estimate_holdout_effects(
        *map(Dataset(spark, folder).table, ("experiment_users", "pays", "holdout_pays"))
    )
