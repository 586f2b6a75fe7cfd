"""The training table: last week's prints, whether each was tapped, and the history behind it."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.features.history import (
    join_history,
    aggregate_payments,
    fill_missing_history,
)
from slotwise.functions.nulls import all_not_null
from slotwise.operators.copies import COPY_COUNT_COLUMN, repeat_rows
from slotwise.operators.tally import count_source_rows, aggregate_events
from slotwise.periods import Periods
from slotwise.schemas import (
    IMPRESSION_KEYS,
    LABEL_COLUMN,
    USER_OFFER_KEYS,
    PRINTS,
    SLOT_KEYS,
    SLOT_HISTORY_COLUMNS,
    TAPS,
    TRAINING_COLUMNS,
)


def count_matching_taps() -> Column:
    """Return the impression's tap count, or 0 if any of its key columns is null."""
    return F.when(all_not_null(IMPRESSION_KEYS), F.col("n_taps")).otherwise(0)


def label(impression_counts: DataFrame, *, fan_out: bool = True) -> DataFrame:
    """Convert impressions with ``n_prints`` and ``n_taps`` into training rows with a label and a copy count.

    With ``fan_out``, m identical prints and n matching taps get a copy count of ``m * max(n, 1)``, the
    number of rows a left join would produce. Without it, the copy count is m.
    """
    rows_per_print = (
        F.greatest(count_matching_taps(), F.lit(1)) if fan_out else F.lit(1)
    )
    return (
        impression_counts.where(F.col("n_prints") > 0)
        .withColumns(
            {
                LABEL_COLUMN: (count_matching_taps() > 0).cast("long"),
                COPY_COUNT_COLUMN: F.col("n_prints") * rows_per_print,
            }
        )
        .drop("n_prints", "n_taps")
    )


def aggregate_impressions(events: Events) -> DataFrame:
    """Compute ``n_prints`` and ``n_taps`` for each user, offer, slot and day with at least one print or tap."""
    return aggregate_events(events.log(PRINTS, TAPS), IMPRESSION_KEYS).select(
        *IMPRESSION_KEYS, "n_prints", "n_taps"
    )


def _aggregate_impressions_with_slot_history(
    events: Events, periods: Periods
) -> DataFrame:
    """Compute ``n_prints`` and ``n_taps`` per slot and label day, along with the slot's history counts.

    The label days are few and known in advance, so their counts share one conditional aggregation with
    the history counts. Prints and taps are read once and shuffled once, with no join.
    """

    def aggregate_day(day: date) -> Column:
        matches_day = F.col("day") == day
        n_prints = count_source_rows(PRINTS, matches_day)
        n_taps = count_source_rows(TAPS, matches_day)
        return F.struct(
            F.lit(day).alias("day"), n_prints.alias("n_prints"), n_taps.alias("n_taps")
        )

    is_history = periods.in_history() & all_not_null(SLOT_KEYS)
    return (
        events.log(PRINTS, TAPS)
        .where(periods.in_lookback())
        .groupBy(*SLOT_KEYS)
        .agg(
            count_source_rows(PRINTS, is_history).alias("q_prints_past"),
            count_source_rows(TAPS, is_history).alias("q_taps_past"),
            F.array(*map(aggregate_day, periods.label_days)).alias("label_days"),
        )
        .select(*SLOT_KEYS, *SLOT_HISTORY_COLUMNS, F.inline("label_days"))
    )


def build_weighted_features(
    events: Events, periods: Periods, *, fan_out: bool = True
) -> DataFrame:
    """The training table as distinct rows with ``n_copies``, which is all that reports and models need."""
    labelled = label(
        _aggregate_impressions_with_slot_history(events, periods), fan_out=fan_out
    )
    payments = aggregate_payments(events.where(periods.in_history()), fan_out=fan_out)
    return fill_missing_history(
        join_history(labelled, payments, USER_OFFER_KEYS)
    ).select(*TRAINING_COLUMNS, COPY_COUNT_COLUMN)


def build_features(
    events: Events, periods: Periods, *, fan_out: bool = True
) -> DataFrame:
    """The training table for one pivot date.

    Each print of the label period says whether it was tapped that day, how often the user saw and
    tapped the offer in that slot during the history period, and how often and how much they paid
    for it on days when they also tapped it. A null key matches nothing, but its print stays.

    By default a print appears once per matching tap and a payment counts once per tap of its day.
    ``fan_out=False`` gives one row per print and counts each payment once.
    """
    return repeat_rows(build_weighted_features(events, periods, fan_out=fan_out))
