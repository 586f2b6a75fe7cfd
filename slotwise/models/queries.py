"""Predefined queries that fit a model and return its results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.dataset import PERIODS, PIVOT, Dataset, create_scratch_lake
from slotwise.features.training import build_weighted_features
from slotwise.models.evaluation import calibration_on_next, input_importance
from slotwise.models.head_to_head import rate_offers
from slotwise.models.next_carousel import recommend_untapped
from slotwise.models.odds import odds_ratios
from slotwise.models.payments import forecast_spend, predict_payers
from slotwise.models.position_bias import fit_position_bias
from slotwise.plans.scoring import (
    publish_backtest,
    publish_carousel,
    publish_segments,
    score_week,
    train_for_pivot,
)


def tap_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The training table scored by a stored model that was fitted on the week before."""
    lake = create_scratch_lake(spark)
    events = Dataset(spark, folder).events()
    train_for_pivot(lake, PIVOT, events)
    return score_week(lake, PIVOT, events)


def tap_model_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tap odds ratio for each history feature and slot."""
    return odds_ratios(
        build_weighted_features(Dataset(spark, folder).events(), PERIODS)
    )


def tap_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Tune, refit and evaluate the tap model for each of the last three weeks."""
    return publish_backtest(
        create_scratch_lake(spark),
        PIVOT,
        weeks=3,
        events=Dataset(spark, folder).events(),
    )


def tap_model_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted tap probabilities with observed tap rates on a holdout week."""
    events = Dataset(spark, folder).events()
    return calibration_on_next(
        build_weighted_features(events, PERIODS.previous()),
        build_weighted_features(events, PERIODS),
    )


def tap_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the tap model's features by the drop in performance on a holdout week without each one."""
    events = Dataset(spark, folder).events()
    return input_importance(
        build_weighted_features(events, PERIODS.previous()),
        build_weighted_features(events, PERIODS),
    )


def position_bias_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each offer's attractiveness and each slot's position bias."""
    return fit_position_bias(Dataset(spark, folder).events())


def offer_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Rate offers by which one users tap when shown several on the same day."""
    return rate_offers(Dataset(spark, folder).events())


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into five segments by the offers they tap."""
    return publish_segments(create_scratch_lake(spark), Dataset(spark, folder).events())


def next_carousel(spark: SparkSession, folder: str) -> DataFrame:
    """Return each recently active user's top four offers by tap probability, as stored for serving."""
    return publish_carousel(
        create_scratch_lake(spark), PIVOT, Dataset(spark, folder).events()
    )


def recommend_new_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend four offers per user that they had not tapped before the pivot but similar users had."""
    return recommend_untapped(
        Dataset(spark, folder).events().taps.where(F.col("day") < PIVOT)
    )


def payment_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each recently active user-offer pair's payment probability for the week starting at the pivot."""
    return predict_payers(Dataset(spark, folder).events(), PIVOT)


def spend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each recently active user's spend for the week starting at the pivot."""
    return forecast_spend(Dataset(spark, folder).events(), PIVOT)
