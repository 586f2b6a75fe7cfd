"""Rows, users and tap rate of a training table, plain or counted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.numbers import safe_divide
from slotwise.operators.copies import get_row_weight
from slotwise.schemas import LABEL_COLUMN

# Maps each dashboard filter column to the flag that marks subtotal rows aggregated over it.
FILTERS = {"day": "all_days", "value_prop": "all_offers", "position": "all_positions"}


def _build_metric_columns(training: DataFrame) -> list[Column]:
    n_rows = F.sum(get_row_weight(training))
    n_tapped = F.sum(get_row_weight(training) * F.col(LABEL_COLUMN))
    return [
        n_rows.alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        n_tapped.alias("n_tapped"),
        safe_divide(n_tapped, n_rows).alias("tap_rate"),
    ]


def summarize(
    training: DataFrame, keys: Sequence[str] = ("value_prop", "position")
) -> DataFrame:
    """Aggregate metrics by ``keys``. The distinct count shuffles by key and user, avoiding skew from popular offers."""
    return training.groupBy(*keys).agg(*_build_metric_columns(training))


def filter_totals(training: DataFrame) -> DataFrame:
    """Aggregate metrics for every combination of dashboard filters.

    Distinct user counts are not additive across days, offers or slots, so each subtotal must be precomputed.
    """
    subtotal_flags = [
        (F.grouping(column) == 1).alias(flag) for column, flag in FILTERS.items()
    ]
    totals = training.cube(*FILTERS).agg(
        *subtotal_flags, *_build_metric_columns(training)
    )
    return totals.select(
        *FILTERS.values(), *FILTERS, "n_rows", "n_users", "n_tapped", "tap_rate"
    )
