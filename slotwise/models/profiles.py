"""Point-in-time user and offer features for models that predict one week ahead."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.functions.nulls import all_not_null
from slotwise.models.logistic import log1p_sql, smoothed_log_rate_sql
from slotwise.operators.tally import count_source_rows, aggregate_events
from slotwise.periods import in_weeks_before
from slotwise.schemas import USER_OFFER_KEYS, SOURCES

ACTIVITY_COLUMNS = [
    *(f"{prefix}_{source}" for prefix in ("n", "recent") for source in SOURCES),
    "idle_days",
]

# SQL expressions that turn a user-offer profile into linear model features.
USER_OFFER_FEATURES = {
    **{
        name: log1p_sql(name)
        for name in [
            *ACTIVITY_COLUMNS,
            *(f"user_{source}" for source in SOURCES),
            "user_idle_days",
        ]
    },
    "tap_rate": smoothed_log_rate_sql("n_taps", "n_prints", prior_weight=4),
    "user_tap_rate": smoothed_log_rate_sql("user_taps", "user_prints", prior_weight=20),
    "user_pay_rate": smoothed_log_rate_sql("user_pays", "user_prints", prior_weight=20),
}


def aggregate_activity(
    events: Events, keys: Sequence[str], end_date: date, lookback_weeks: int
) -> DataFrame:
    """Aggregate events by ``keys`` over the ``lookback_weeks`` before ``end_date``.

    Includes ``recent_`` counts for the last week and ``idle_days``, the days since the latest event.
    """
    in_last_week = in_weeks_before(end_date, 1)
    recent_counts = [
        count_source_rows(source, in_last_week).alias(f"recent_{source}")
        for source in SOURCES
    ]
    event_log_df = events.log().where(
        in_weeks_before(end_date, lookback_weeks) & all_not_null(keys)
    )
    return aggregate_events(
        event_log_df,
        keys,
        *recent_counts,
        F.datediff(F.lit(end_date), F.max("day")).alias("idle_days"),
    )


def build_user_offer_profiles(
    events: Events, end_date: date, lookback_weeks: int
) -> DataFrame:
    """Run :func:`aggregate_activity` per user-offer pair and add user-level aggregates across all offers."""
    user_window = Window.partitionBy("user_id")
    user_totals = {
        f"user_{source}": F.sum(f"n_{source}").over(user_window) for source in SOURCES
    }
    return aggregate_activity(
        events, USER_OFFER_KEYS, end_date, lookback_weeks
    ).withColumns(
        {**user_totals, "user_idle_days": F.min("idle_days").over(user_window)}
    )
