"""Rolling and recency features relative to each print's day, and multi-window aggregates.

Window functions run over pre-aggregated rows, at most one per user, offer, day and slot, so window
size is bounded by the date range rather than by event volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.features.history import (
    aggregate_tapped_payment_days,
    fill_missing_history,
)
from slotwise.features.training import aggregate_impressions, label
from slotwise.functions.nulls import all_not_null
from slotwise.functions.numbers import zero_if_null, sum_amount
from slotwise.operators.copies import COPY_COUNT_COLUMN, repeat_rows
from slotwise.operators.tally import count_source_rows, aggregate_events
from slotwise.operators.unions import union_all
from slotwise.periods import in_weeks_before
from slotwise.schemas import (
    AMOUNT_SUM_TYPE,
    IMPRESSION_KEYS,
    USER_OFFER_KEYS,
    USER_OFFER_DAY_KEYS,
    SLOT_KEYS,
    SOURCES,
    TRAINING_COLUMNS,
)


def rolling_features(events: Events, history_days: int = 21) -> DataFrame:
    """Build training rows for all prints with a non-null day, using the preceding ``history_days`` as history."""
    dated_events = events.where(F.col("day").isNotNull())
    daily_payments = aggregate_tapped_payment_days(dated_events).select(
        *USER_OFFER_DAY_KEYS, "n_pairs", "sum_paired"
    )

    def rolling_sum(value_col: str, partition_keys: Sequence[str]) -> Column:
        """Subtract two cumulative sums, since Spark would recompute a sliding frame for every row."""
        window = Window.partitionBy(*partition_keys).orderBy("day_no")
        sum_before_day = F.sum(value_col).over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        )
        sum_before_window = F.sum(value_col).over(
            window.rangeBetween(Window.unboundedPreceding, -history_days - 1)
        )
        return F.when(
            all_not_null(partition_keys),
            sum_before_day - zero_if_null(sum_before_window),
        )

    # Repartition by user and offer so the windows at both grains share a single shuffle.
    daily_totals = (
        union_all([aggregate_impressions(dated_events), daily_payments])
        .repartition(*USER_OFFER_KEYS)
        .withColumn("day_no", F.unix_date("day"))
    )
    with_history = daily_totals.withColumns(
        {
            "q_prints_past": rolling_sum("n_prints", SLOT_KEYS),
            "q_taps_past": rolling_sum("n_taps", SLOT_KEYS),
            "q_pays_past": rolling_sum("n_pairs", USER_OFFER_KEYS),
            "sum_pays_past": rolling_sum("sum_paired", USER_OFFER_KEYS).cast(
                AMOUNT_SUM_TYPE
            ),
        }
    )
    return repeat_rows(
        fill_missing_history(label(with_history)).select(
            *TRAINING_COLUMNS, COPY_COUNT_COLUMN
        )
    )


def recency_features(events: Events) -> DataFrame:
    """Return all prints with the days since the user last saw, tapped and paid for the offer, excluding same-day events."""
    prior_days_window = (
        Window.partitionBy(*USER_OFFER_KEYS)
        .orderBy("day_no")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    day_no = F.col("day_no")

    def days_since(count_col: str) -> Column:
        last_event_day = F.max(F.when(F.col(count_col) > 0, day_no)).over(
            prior_days_window
        )
        return F.when(all_not_null(USER_OFFER_KEYS), day_no - last_event_day).cast(
            "long"
        )

    daily_totals = aggregate_events(events.log(), IMPRESSION_KEYS).withColumn(
        "day_no", F.unix_date("day")
    )
    return repeat_rows(
        daily_totals.select(
            *IMPRESSION_KEYS,
            days_since("n_prints").alias("days_since_print"),
            days_since("n_taps").alias("days_since_tap"),
            days_since("n_pays").alias("days_since_pay"),
            F.col("n_prints").alias(COPY_COUNT_COLUMN),
        )
    )


def build_multi_window_features(
    events: Events, pivot: date, window_weeks: Sequence[int] = (1, 2, 4)
) -> DataFrame:
    """Aggregate prints, taps and payments per user and offer over several lookback windows ending at ``pivot``.

    These are the features available for scoring on the pivot date. Payments do not require a matching tap.
    """
    agg_exprs = []
    for num_weeks in window_weeks:
        in_window, suffix = in_weeks_before(pivot, num_weeks), f"{7 * num_weeks}d"
        agg_exprs += [
            count_source_rows(name, in_window).alias(f"q_{name}_{suffix}")
            for name in SOURCES
        ]
        agg_exprs.append(
            sum_amount(F.when(in_window, F.col("total"))).alias(f"sum_pays_{suffix}")
        )
    return (
        events.log()
        .where(
            in_weeks_before(pivot, max(window_weeks)) & all_not_null(USER_OFFER_KEYS)
        )
        .groupBy(*USER_OFFER_KEYS)
        .agg(*agg_exprs)
    )
