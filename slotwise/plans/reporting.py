"""Publish reports, feature tables and model outputs derived from a lake's raw tables as product tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.features import rolling
from slotwise.features.training import build_features, build_weighted_features
from slotwise.models import (
    evaluation,
    head_to_head,
    next_carousel,
    odds,
    payments,
    position_bias,
)
from slotwise.payments import attribution, payers, uplift
from slotwise.periods import Periods, as_date
from slotwise.plans.build import TRAINING_TABLE
from slotwise.quality import profile, repeats, traffic, training, volumes
from slotwise.reports import dashboard, history_features, offers, users
from slotwise.sketches import audiences, distributions
from slotwise.storage.lake import Lake

# Reports on the full event log.
EVENT_REPORTS: dict[str, Callable[[Events], DataFrame]] = {
    "raw_table_profile": profile.profile_sources,
    "offer_spelling_variants": profile.spelling_variants,
    "repeated_rows_report": repeats.repeated_rows,
    "late_arrival_report": volumes.arrival_lags,
    "orphan_taps": traffic.unmatched_taps,
    "abnormal_users": traffic.suspect_users,
    "features_rolling_history": rolling.rolling_features,
    "impression_recency": rolling.recency_features,
    "offer_funnel": offers.funnel,
    "offer_weekly_trend": offers.weekly_trend,
    "exposure_fatigue": offers.fatigue,
    "offer_affinity": lambda events: offers.compute_affinity(events.taps),
    "rolling_active_users": users.active_users,
    "weekly_retention": users.retention,
    "attribute_payments": lambda events: attribution.join_same_day_taps(
        events.pays, events.taps
    ),
    "attributed_revenue": attribution.revenue_by_channel,
    "last_tap_attribution": attribution.credit_last_tap,
    "shared_tap_attribution": attribution.credit_all_taps,
    "top_payers_per_offer": lambda events: payers.get_top_payers(events.pays),
    "approx_offer_reach": audiences.reach,
    "approx_audience_overlap": lambda events: audiences.estimate_audience_overlap(
        events.prints
    ),
    "approx_payment_quantiles": lambda events: distributions.estimate_amount_quantiles(
        events.pays
    ),
    "approx_heavy_users": distributions.heavy_users,
    "position_bias_fit": position_bias.fit_position_bias,
    "offer_head_to_head": head_to_head.rate_offers,
}

# Reports as of a pivot date.
PERIOD_REPORTS: dict[str, Callable[[Events, Periods], DataFrame]] = {
    "source_readiness": volumes.readiness,
    "daily_volume_anomalies": volumes.volume_anomalies,
    "join_fanout_audit": training.fan_out_by_offer,
    "late_label_report": training.labels_by_wait,
    "features_without_fanout": lambda events, periods: build_features(
        events, periods, fan_out=False
    ),
    "multi_window_history": lambda events, periods: rolling.build_multi_window_features(
        events, periods.pivot
    ),
    "time_to_first_payment": lambda events, periods: payers.compute_conversion_curves(
        events, periods.pivot
    ),
    "payer_value_scores": lambda events, periods: payers.compute_rfm_scores(
        events.pays, periods.pivot
    ),
    "carousel_payment_uplift": uplift.payment_uplift,
    "payment_propensity": lambda events, periods: payments.predict_payers(
        events, periods.pivot
    ),
    "spend_forecast": lambda events, periods: payments.forecast_spend(
        events, periods.pivot
    ),
    "recommend_new_offers": lambda events, periods: next_carousel.recommend_untapped(
        events.taps.where(F.col("day") < periods.pivot)
    ),
}

# Reports on a pivot's training table.
TRAINING_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "feature_summary": dashboard.summarize,
    "tap_rate_by_history": history_features.tap_rate_by_band,
    "feature_statistics": history_features.describe_features,
    "tap_model_odds": odds.odds_ratios,
}

# Reports on two training tables: the previous week's and the pivot's.
WEEK_OVER_WEEK_REPORTS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "feature_drift": history_features.stability,
    "tap_model_calibration": evaluation.calibration_on_next,
    "tap_feature_importance": evaluation.input_importance,
}

REPORTS = sorted(
    [*EVENT_REPORTS, *PERIOD_REPORTS, *TRAINING_REPORTS, *WEEK_OVER_WEEK_REPORTS]
)


def publish_report(lake: Lake, name: str, pivot: date | str | None = None) -> DataFrame:
    """Overwrite the product table ``name`` with the report of the same name and return the stored rows.

    If ``pivot`` is omitted, training table reports read the stored table instead of building one.
    """
    if name not in REPORTS:
        raise ValueError(f"there is no report called {name!r}")
    return lake.publish(name, _build_report(lake, name, pivot))


def publish_rolling_reach(
    lake: Lake, start_date: date | str | None = None
) -> DataFrame:
    """Store daily audience sketches from ``start_date`` (all days by default) and publish rolling reach per offer.

    The product table ``approx_rolling_reach`` is built from the stored sketches, so older prints are not rescanned.
    """
    prints_df = Events.from_lake(lake).prints
    if start_date is not None:
        prints_df = prints_df.where(F.col("day") >= as_date(start_date, "first day"))
    return lake.publish(
        "approx_rolling_reach",
        audiences.estimate_rolling_reach(
            audiences.store_daily_audiences(lake, prints_df)
        ),
    )


def _build_report(lake: Lake, name: str, pivot: date | str | None) -> DataFrame:
    if name in TRAINING_REPORTS and pivot is None:
        return TRAINING_REPORTS[name](lake.product(TRAINING_TABLE).read())
    events = Events.from_lake(lake)
    if name in EVENT_REPORTS:
        return EVENT_REPORTS[name](events)
    periods = Periods(pivot)
    if name in PERIOD_REPORTS:
        return PERIOD_REPORTS[name](events, periods)
    if name in TRAINING_REPORTS:
        return TRAINING_REPORTS[name](build_weighted_features(events, periods))
    return WEEK_OVER_WEEK_REPORTS[name](
        build_weighted_features(events, periods.previous()),
        build_weighted_features(events, periods),
    )
