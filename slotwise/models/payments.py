"""Payment propensity and spend forecasts for the coming week.

Both models train on point-in-time snapshots of earlier weeks: profiles up to a cutoff date, and
labels from the week starting on it. No data dated on or after the pivot is read.
"""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.features.history import join_history
from slotwise.functions.numbers import log_scale, zero_if_null, safe_divide
from slotwise.models.logistic import FeatureSpec, fit_logistic, with_probability
from slotwise.models.profiles import (
    ACTIVITY_COLUMNS,
    USER_OFFER_FEATURES,
    aggregate_activity,
    build_user_offer_profiles,
)
from slotwise.operators.copies import COPY_COUNT_COLUMN
from slotwise.operators.literals import create_literal_df
from slotwise.operators.unions import union_all
from slotwise.periods import in_weeks_before
from slotwise.schemas import USER_OFFER_KEYS
from slotwise.storage.scratch import stash, stashed

WEEK = timedelta(weeks=1)
PROPENSITY_PROFILE_WEEKS = 3
SPEND_PROFILE_WEEKS = 4
# Shrinkage prior: a user's mean amount outweighs the global mean after this many payments.
AMOUNT_PRIOR_PAYS = 3


def _with_outcomes(
    profiles_df: DataFrame, payments_df: DataFrame, keys: list[str], week_start: date
) -> DataFrame:
    """Add each key's payment count and total amount for the week starting at ``week_start``."""
    week_payments_df = payments_df.where(in_weeks_before(week_start + WEEK, 1))
    outcomes_df = week_payments_df.groupBy(*keys).agg(
        F.count("*").alias("next_pays"), F.sum("total").alias("next_spend")
    )
    return join_history(profiles_df, outcomes_df, keys).withColumns(
        {name: zero_if_null(name) for name in ("next_pays", "next_spend")}
    )


def predict_payers(events: Events, pivot: date) -> DataFrame:
    """Predict next week's payment probability for each user-offer pair active in the three weeks before ``pivot``."""
    label_start = pivot - WEEK
    labelled_df = _with_outcomes(
        build_user_offer_profiles(events, label_start, PROPENSITY_PROFILE_WEEKS),
        events.pays,
        USER_OFFER_KEYS,
        label_start,
    )
    with stashed(
        labelled_df.withColumns(
            {"paid": (F.col("next_pays") > 0).cast("long"), COPY_COUNT_COLUMN: F.lit(1)}
        )
    ) as training_df:
        model = fit_logistic(
            training_df,
            "paid",
            FeatureSpec(USER_OFFER_FEATURES, {"offer": "value_prop"}),
        )
    scored_df = with_probability(
        model,
        build_user_offer_profiles(events, pivot, PROPENSITY_PROFILE_WEEKS),
        "pay_probability",
    )
    return scored_df.select(
        *USER_OFFER_KEYS, "n_prints", "n_taps", "n_pays", "pay_probability"
    )


def forecast_spend(events: Events, pivot: date, training_weeks: int = 2) -> DataFrame:
    """Forecast spend in the week starting at ``pivot`` for each user active in the previous four weeks.

    Amounts are too long-tailed to regress on. Instead, a Poisson regression allocates a baseline week's
    payments across users, and each is valued at the user's mean amount, shrunk towards the global mean.
    """

    def build_profiles(end_date: date) -> DataFrame:
        return aggregate_activity(events, ["user_id"], end_date, SPEND_PROFILE_WEEKS)

    past_spend = F.col("sum_pays").alias("past_spend")
    week_starts = [
        pivot - weeks_ago * WEEK for weeks_ago in range(1, training_weeks + 1)
    ]
    weekly_dfs = [
        _with_outcomes(build_profiles(start), events.pays, ["user_id"], start)
        for start in week_starts
    ]
    with stashed(union_all(weekly_dfs)) as training_df:
        n_payments, mean_amount = training_df.agg(
            F.sum("next_pays"), safe_divide(F.sum("next_spend"), F.sum("next_pays"))
        ).first()
        if not n_payments:
            return build_profiles(pivot).select(
                "user_id", past_spend, F.lit(0.0).alias("expected_spend")
            )
        forecasts_df = _forecast_payments(training_df, build_profiles(pivot))
        forecasts_df = stash(
            forecasts_df.select("user_id", "n_pays", "sum_pays", "prediction")
        )

    baseline_payments = (
        n_payments
        / training_weeks
        * _estimate_baseline_share(events.pays, pivot, training_weeks)
    )
    expected_payments = baseline_payments * safe_divide(
        "prediction", forecasts_df.agg(F.sum("prediction")).scalar()
    )
    smoothed_amount = safe_divide(
        F.col("sum_pays") + AMOUNT_PRIOR_PAYS * mean_amount,
        F.col("n_pays") + AMOUNT_PRIOR_PAYS,
    )
    expected_spend = expected_payments * F.greatest(smoothed_amount, F.lit(0.0))
    return forecasts_df.select(
        "user_id", past_spend, expected_spend.alias("expected_spend")
    )


def _estimate_baseline_share(
    payments_df: DataFrame, pivot: date, lookback_weeks: int
) -> float:
    """Estimate the fraction of recent payments not due to promotional spikes, using the median daily count."""
    daily_counts_df = (
        payments_df.where(in_weeks_before(pivot, lookback_weeks)).groupBy("day").count()
    )
    return min(
        1.0,
        daily_counts_df.agg(
            safe_divide(7 * lookback_weeks * F.median("count"), F.sum("count"))
        ).first()[0],
    )


def _forecast_payments(training_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Fit a Poisson regression of ``next_pays`` on ``training_df`` and add its ``prediction`` to ``users_df``."""
    terms = {f"log_{name}": log_scale(name) for name in ACTIVITY_COLUMNS}

    def with_features(profiles_df: DataFrame) -> DataFrame:
        return VectorAssembler(inputCols=list(terms), outputCol="features").transform(
            profiles_df.withColumns(terms)
        )

    # Two dummy rows prevent a degenerate fit when all real users are identical.
    dummy_df = create_literal_df(
        training_df.sparkSession, [(0,), (1,)], "next_pays long"
    )
    estimator = GeneralizedLinearRegression(
        family="poisson", labelCol="next_pays", regParam=1e-3, tol=1e-4
    )
    return estimator.fit(with_features(union_all([training_df, dummy_df]))).transform(
        with_features(users_df)
    )
