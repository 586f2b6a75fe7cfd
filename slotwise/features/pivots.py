"""The training table for many pivot dates from one pass over the events."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.features.history import join_history, fill_missing_history
from slotwise.features.training import label
from slotwise.functions.dates import in_date_range
from slotwise.functions.nulls import all_not_null
from slotwise.operators.copies import COPY_COUNT_COLUMN
from slotwise.operators.tally import count_source_rows
from slotwise.operators.unions import union_all
from slotwise.periods import Periods
from slotwise.schemas import (
    AMOUNT_SUM_TYPE,
    HISTORY_COLUMNS,
    IMPRESSION_KEYS,
    USER_OFFER_KEYS,
    USER_OFFER_DAY_KEYS,
    PAYS,
    PRINTS,
    SLOT_KEYS,
    TAPS,
    TRAINING_COLUMNS,
)

# More pivots in one aggregation would exceed the limits of whole-stage code generation.
PIVOTS_PER_PASS = 14


def batch_pivots(pivots: Sequence[Periods]) -> list[list[Periods]]:
    """Deduplicate pivots and batch them in date order, so those whose periods overlap most share a pass."""
    sorted_pivots = sorted(set(pivots), key=lambda periods: periods.pivot)
    return [
        sorted_pivots[start : start + PIVOTS_PER_PASS]
        for start in range(0, len(sorted_pivots), PIVOTS_PER_PASS)
    ]


def build_weighted_features_by_pivot(
    events: Events, pivots: Sequence[Periods], *, as_loaded: bool = False
) -> DataFrame:
    """Build count-weighted training rows for each pivot, identified by a ``pivot_date`` column.

    With ``as_loaded``, each pivot uses only the rows loaded on or before its date.

    Events are not replicated per pivot. Each aggregate is an array with one element per pivot, so the
    shuffles and joins process about as many rows as a single build. Pivots are exploded only at the end.
    """
    if not pivots:
        raise ValueError("at least one pivot date is needed")
    return union_all(
        _PivotBatch(events, batch, as_loaded).features()
        for batch in batch_pivots(pivots)
    )


class _PivotBatch:
    """Computes aggregates for a batch of pivots as arrays with one element per pivot."""

    def __init__(
        self, events: Events, pivots: Sequence[Periods], as_loaded: bool
    ) -> None:
        day = F.col("day")
        self._dates = [periods.pivot for periods in pivots]
        load_filters = [
            F.col("load_day") <= pivot if as_loaded else F.lit(True)
            for pivot in self._dates
        ]
        self._in_label = [
            periods.in_label() & is_loaded
            for periods, is_loaded in zip(pivots, load_filters)
        ]
        self._in_history = [
            periods.in_history() & is_loaded
            for periods, is_loaded in zip(pivots, load_filters)
        ]
        label_starts = [periods.label_start for periods in pivots]
        self._recent = events.where(
            in_date_range(day, min(label_starts), max(self._dates))
        )
        self._past = events.where(
            in_date_range(
                day, min(periods.history_start for periods in pivots), max(label_starts)
            )
        )

    def features(self) -> DataFrame:
        joined_df = join_history(
            join_history(self._impressions(), self._slot_history(), SLOT_KEYS),
            self._payment_history(),
            USER_OFFER_KEYS,
        )
        exploded_df = joined_df.select(
            "*", F.posexplode(F.lit(self._dates)).alias("entry", "pivot_date")
        )
        pivot_metrics = {
            name: F.get(name, F.col("entry"))
            for name in ("n_prints", "n_taps", *HISTORY_COLUMNS)
        }
        return fill_missing_history(
            label(exploded_df.withColumns(pivot_metrics))
        ).select("pivot_date", *TRAINING_COLUMNS, COPY_COUNT_COLUMN)

    def _impressions(self) -> DataFrame:
        return (
            self._recent.log(PRINTS, TAPS)
            .groupBy(*IMPRESSION_KEYS)
            .agg(
                _count_by_period(PRINTS, self._in_label).alias("n_prints"),
                _count_by_period(TAPS, self._in_label).alias("n_taps"),
            )
        )

    def _slot_history(self) -> DataFrame:
        return (
            self._past.log(PRINTS, TAPS)
            .where(all_not_null(SLOT_KEYS))
            .groupBy(*SLOT_KEYS)
            .agg(
                _count_by_period(PRINTS, self._in_history).alias("q_prints_past"),
                _count_by_period(TAPS, self._in_history).alias("q_taps_past"),
            )
        )

    def _payment_history(self) -> DataFrame:
        daily_totals = (
            self._past.log(TAPS, PAYS)
            .where(all_not_null(USER_OFFER_KEYS))
            .groupBy(*USER_OFFER_DAY_KEYS)
            .agg(
                _count_by_period(TAPS, self._in_history).alias("taps"),
                _count_by_period(PAYS, self._in_history).alias("pays"),
                F.array(
                    *(
                        F.sum(F.when(in_period, F.col("total")))
                        for in_period in self._in_history
                    )
                ).alias("amounts"),
            )
            .where((F.array_max("taps") > 0) & (F.array_max("pays") > 0))
        )
        pair_counts = self._per_pivot(
            lambda i: F.sum(F.get("pays", i) * F.get("taps", i))
        )
        amounts = self._per_pivot(
            lambda i: F.sum(F.get("amounts", i) * F.get("taps", i)).cast(
                AMOUNT_SUM_TYPE
            )
        )
        return daily_totals.groupBy(*USER_OFFER_KEYS).agg(
            pair_counts.alias("q_pays_past"), amounts.alias("sum_pays_past")
        )

    def _per_pivot(self, agg_fn: Callable[[int], Column]) -> Column:
        return F.array(*map(agg_fn, range(len(self._dates))))


def _count_by_period(source: str, periods: Sequence[Column]) -> Column:
    """Return an aggregate expression for an array of the source's row counts, one per period."""
    return F.array(*(count_source_rows(source, in_period) for in_period in periods))
