"""Weekly model jobs: train and save, score, backtest, and publish the carousel for serving."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from slotwise.events import Events
from slotwise.features.training import build_weighted_features
from slotwise.models.backtest import backtest
from slotwise.models.next_carousel import choose_carousel
from slotwise.models.segments import segment_users
from slotwise.models.tap_model import (
    fit_tap_model,
    load_tap_model,
    score_taps,
    store_tap_model,
)
from slotwise.operators.copies import repeat_rows
from slotwise.periods import Periods
from slotwise.storage.lake import Lake


def train_for_pivot(
    lake: Lake, pivot: date | str, events: Events | None = None
) -> None:
    """Train and save a tap model for scoring the label week of ``pivot``, using only earlier data to avoid leakage."""
    periods = Periods(pivot).previous()
    store_tap_model(
        lake,
        fit_tap_model(
            build_weighted_features(events or Events.from_lake(lake), periods)
        ),
    )


def score_week(
    lake: Lake, pivot: date | str, events: Events | None = None
) -> DataFrame:
    """Score the training rows of ``pivot`` with the saved model and publish the product table ``tap_scores``."""
    periods = Periods(pivot)
    features_df = build_weighted_features(events or Events.from_lake(lake), periods)
    return lake.publish(
        "tap_scores", repeat_rows(score_taps(load_tap_model(lake), features_df))
    )


def publish_backtest(
    lake: Lake, pivot: date | str, weeks: int = 3, events: Events | None = None
) -> DataFrame:
    """Backtest the model over ``weeks`` weeks up to ``pivot`` and overwrite the product table ``tap_model_backtest``."""
    last_pivot = Periods(pivot).pivot
    test_periods = [
        Periods(last_pivot - timedelta(weeks=weeks_back))
        for weeks_back in reversed(range(weeks))
    ]
    return lake.publish(
        "tap_model_backtest",
        backtest(lake, events or Events.from_lake(lake), test_periods),
    )


def publish_carousel(
    lake: Lake, pivot: date | str, events: Events | None = None
) -> DataFrame:
    """Overwrite the product table ``next_carousel`` with the offers to show each recent user starting on ``pivot``."""
    periods = Periods(pivot)
    return lake.publish(
        "next_carousel", choose_carousel(events or Events.from_lake(lake), periods)
    )


def publish_segments(lake: Lake, events: Events | None = None) -> DataFrame:
    """Segment users, publish the product tables ``segment_centres`` and ``user_segments``, and return the latter."""
    segments = segment_users((events or Events.from_lake(lake)).taps)
    lake.product("segment_centres").replace(segments.centres)
    return lake.publish("user_segments", segments.members)
