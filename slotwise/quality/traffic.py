"""Checks for traffic that would bias a model: unmatched taps, shared IDs and bots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.features.training import aggregate_impressions
from slotwise.functions.nulls import all_not_null
from slotwise.operators.copies import COPY_COUNT_COLUMN, repeat_rows
from slotwise.operators.tally import aggregate_events
from slotwise.schemas import (
    IMPRESSION_KEYS,
    USER_OFFER_KEYS,
    USER_OFFER_DAY_KEYS,
    PRINTS,
    SLOT_KEYS,
    TAPS,
)
from slotwise.storage.scratch import stash


def unmatched_taps(events: Events) -> DataFrame:
    """Return taps that have no matching print, and so cannot become labels, with the likely ``reason``.

    Reasons in order of precedence: null_key, day_before (the print was on the previous day),
    other_position (the offer was shown in a different carousel position) or no_print.
    """
    previous_day_window = (
        Window.partitionBy(*SLOT_KEYS).orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    same_day_window = Window.partitionBy(*USER_OFFER_DAY_KEYS)
    reason = (
        F.when(~all_not_null(IMPRESSION_KEYS), "null_key")
        .when(F.col("n_prints") > 0, None)
        .when(F.sum("n_prints").over(previous_day_window) > 0, "day_before")
        .when(F.sum("n_prints").over(same_day_window) > 0, "other_position")
        .otherwise("no_print")
    )
    # Repartition by user and offer so that both windows share one shuffle.
    impressions = aggregate_impressions(events).repartition(*USER_OFFER_KEYS)
    classified = impressions.select(
        *IMPRESSION_KEYS,
        reason.alias("reason"),
        F.col("n_taps").alias(COPY_COUNT_COLUMN)
    )
    return repeat_rows(classified.where(F.col("reason").isNotNull()))


def suspect_users(
    events: Events,
    heavy_factor: int = 20,
    bot_min_prints: int = 50,
    bot_tap_percent: int = 70,
) -> DataFrame:
    """Return users with over ``heavy_factor`` times the median print count, or with a bot-like tap rate.

    The median is exact. Spark computes it from a histogram of the counts, which stays small because
    N prints produce fewer than sqrt(2N) distinct counts.
    """
    n_prints = F.col("n_prints")
    n_taps = F.col("n_taps")
    user_counts = aggregate_events(
        events.log(PRINTS, TAPS).where(F.col("user_id").isNotNull()), ["user_id"]
    )
    users = stash(user_counts.where(n_prints > 0).select("user_id", n_prints, n_taps))
    flags = {
        "is_heavy": n_prints > heavy_factor * users.agg(F.median("n_prints")).scalar(),
        "is_robot": (n_prints >= bot_min_prints)
        & (100 * n_taps >= bot_tap_percent * n_prints),
    }
    return users.withColumns(flags).where(F.col("is_heavy") | F.col("is_robot"))
