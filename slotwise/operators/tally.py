"""Aggregate a unioned event log at any grain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.numbers import sum_amount
from slotwise.schemas import SOURCES


def is_source(source: str) -> Column:
    """Return a predicate matching event log rows from the given source."""
    return F.expr(f"source = '{source}'")


def count_source_rows(source: str, condition: Column) -> Column:
    """Return an aggregate expression counting the rows from ``source`` that match ``condition``."""
    return F.count_if(is_source(source) & condition)


def aggregate_events(
    log_df: DataFrame, keys: Sequence[str | Column], *extra_aggs: Column
) -> DataFrame:
    """Return one row per key with ``n_prints``, ``n_taps``, ``n_pays``, ``sum_pays`` and any ``extra_aggs``.

    This is the first step of most jobs. Map-side partial aggregation reduces a hot key or a heavily
    duplicated row to one shuffled row per task, and downstream steps see at most one row per key.
    Catalyst prunes unused aggregates. Null keys form their own group.
    """
    count_exprs = [
        F.expr(f"count_if(source = '{source}') AS n_{source}") for source in SOURCES
    ]
    return log_df.groupBy(*keys).agg(
        *count_exprs, sum_amount("total").alias("sum_pays"), *extra_aggs
    )
