"""User-offer interaction features aggregated over the history period."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.functions.nulls import all_not_null
from slotwise.functions.numbers import zero_if_null, sum_amount
from slotwise.operators.tally import aggregate_events
from slotwise.periods import Periods
from slotwise.schemas import (
    HISTORY_COLUMNS,
    USER_OFFER_KEYS,
    USER_OFFER_DAY_KEYS,
    PAYS,
    PRINTS,
    SLOT_KEYS,
    TAPS,
)


def count_events_by_slot(events: Events) -> DataFrame:
    """Count prints and taps per user, offer and slot, excluding null join keys. Taps can exceed prints."""
    counts = aggregate_events(
        events.log(PRINTS, TAPS).where(all_not_null(SLOT_KEYS)), SLOT_KEYS
    )
    return counts.select(
        *SLOT_KEYS,
        F.col("n_prints").alias("q_prints_past"),
        F.col("n_taps").alias("q_taps_past"),
    )


def count_history_events(df: DataFrame, periods: Periods, output_col: str) -> DataFrame:
    """Count one source's events in the history period per user, offer and slot. Null keys form their own groups."""
    return (
        df.where(periods.in_history())
        .groupBy(*SLOT_KEYS)
        .agg(F.count("*").alias(output_col))
    )


def aggregate_tapped_payment_days(events: Events) -> DataFrame:
    """Aggregate payments per user, offer and day, for days with both a tap and a payment.

    ``n_pays`` and ``sum_pays`` include each payment once; ``n_pairs`` and ``sum_paired`` include it once
    per tap. Pair totals are computed by multiplying by the tap count, without materializing the pairs.
    """
    daily_totals = aggregate_events(
        events.log(TAPS, PAYS).where(all_not_null(USER_OFFER_DAY_KEYS)),
        USER_OFFER_DAY_KEYS,
    )
    return daily_totals.where((F.col("n_taps") > 0) & (F.col("n_pays") > 0)).select(
        *USER_OFFER_DAY_KEYS,
        "n_pays",
        "sum_pays",
        (F.col("n_pays") * F.col("n_taps")).alias("n_pairs"),
        (F.col("sum_pays") * F.col("n_taps")).alias("sum_paired"),
    )


def aggregate_payments(events: Events, *, fan_out: bool = True) -> DataFrame:
    """Count and sum payments with a same-day tap per user and offer. With ``fan_out``, each counts once per tap."""
    count_col, amount_col = (
        ("n_pairs", "sum_paired") if fan_out else ("n_pays", "sum_pays")
    )
    return (
        aggregate_tapped_payment_days(events)
        .groupBy(*USER_OFFER_KEYS)
        .agg(
            F.sum(count_col).alias("q_pays_past"),
            sum_amount(amount_col).alias("sum_pays_past"),
        )
    )


def join_history(
    counts_df: DataFrame, history_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join ``history_df``, which must have one row per key. Unmatched rows get null history columns.

    History scales with the user count, so it is not broadcast. Pass pre-aggregated rows to avoid key skew.
    """
    history_cols = [name for name in history_df.columns if name not in join_keys]
    return counts_df.join(history_df, list(join_keys), "left").select(
        *counts_df.columns, *history_cols
    )


def fill_missing_history(df: DataFrame) -> DataFrame:
    """Fill nulls in the history columns with 0, leaving null keys unchanged."""
    return df.withColumns({name: zero_if_null(name) for name in HISTORY_COLUMNS})


@dataclass(frozen=True)
class HistoryFeatures:
    """History features at two grains: prints and taps per user, offer and slot; payments per user and offer."""

    slots: DataFrame
    payments: DataFrame

    @classmethod
    def of(cls, events: Events, periods: Periods) -> HistoryFeatures:
        """The history of the training table for ``periods``."""
        history_events = events.where(periods.in_history())
        return cls(
            count_events_by_slot(history_events), aggregate_payments(history_events)
        )

    def attach_to(self, counts_df: DataFrame) -> DataFrame:
        """Join the four history columns onto pre-aggregated impressions, defaulting to 0."""
        return fill_missing_history(
            join_history(
                join_history(counts_df, self.slots, SLOT_KEYS),
                self.payments,
                USER_OFFER_KEYS,
            )
        )
