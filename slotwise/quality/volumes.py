"""Volume, readiness and ingestion lag checks for each source."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.functions.dates import in_date_range
from slotwise.functions.numbers import safe_divide
from slotwise.operators.literals import create_literal_df
from slotwise.operators.unions import union_all
from slotwise.periods import Periods
from slotwise.schemas import SOURCES


def compute_daily_volumes(events: Events, start: date, end: date) -> DataFrame:
    """Return ``n_rows`` and ``first_load_day`` per source and day in ``[start, end)``, including empty days."""
    event_log = (
        events.log()
        .where(in_date_range(F.col("day"), start, end))
        .select("source", "day", "load_day")
    )
    sources = create_literal_df(
        event_log.sparkSession, [(name,) for name in SOURCES], "source string"
    )
    date_spine = sources.withColumn(
        "day", F.explode(F.sequence(F.lit(start), F.date_sub(F.lit(end), 1)))
    )
    return (
        union_all([event_log.withColumn("is_row", F.lit(True)), date_spine])
        .groupBy("source", "day")
        .agg(
            F.count("is_row").alias("n_rows"), F.min("load_day").alias("first_load_day")
        )
    )


def readiness(events: Events, periods: Periods) -> DataFrame:
    """Count the rows loaded by the pivot date per source and lookback day, marking empty days as not ready."""
    volumes = compute_daily_volumes(
        events.loaded_by(periods.pivot), periods.history_start, periods.pivot
    )
    return volumes.select(
        "source", "day", "n_rows", (F.col("n_rows") > 0).alias("is_ready")
    )


def find_ready_pivots(events: Events, pivots: Sequence[Periods]) -> list[Periods]:
    """Return the pivots whose lookback days all pass :func:`readiness`, checking every pivot in a single scan."""
    start = min(periods.history_start for periods in pivots)
    end = max(periods.pivot for periods in pivots)
    first_load_day = F.col("first_load_day")

    def count_empty_days(periods: Periods) -> Column:
        return F.count_if(
            periods.in_lookback()
            & (first_load_day.isNull() | (first_load_day > periods.pivot))
        )

    empty_day_counts = (
        compute_daily_volumes(events, start, end)
        .agg(*map(count_empty_days, pivots))
        .first()
    )
    return [
        periods for periods, n_empty in zip(pivots, empty_day_counts) if n_empty == 0
    ]


def volume_anomalies(
    events: Events, periods: Periods, baseline_days: int = 14, factor: float = 2.0
) -> DataFrame:
    """Flag lookback days whose volume is more than ``factor`` times lower or higher than the trailing median.

    Using the median prevents one missing or duplicated day from distorting the baseline for later days.
    """
    volumes = compute_daily_volumes(
        events, periods.history_start - timedelta(days=baseline_days), periods.pivot
    )
    baseline_window = (
        Window.partitionBy("source").orderBy("day").rowsBetween(-baseline_days, -1)
    )
    n_rows = F.col("n_rows")
    baseline = F.col("baseline")
    status = (
        F.when(n_rows < baseline / factor, "low")
        .when(n_rows > baseline * factor, "high")
        .otherwise("normal")
    )
    return (
        volumes.withColumn("baseline", F.percentile(n_rows, 0.5).over(baseline_window))
        .where(periods.in_lookback())
        .select("source", "day", n_rows, baseline, status.alias("verdict"))
    )


def arrival_lags(events: Events) -> DataFrame:
    """Return each source's row count and cumulative share of rows by ingestion lag in days."""
    source_window = Window.partitionBy("source")
    n_arrived = F.sum("n_rows").over(source_window.orderBy("lag_days"))
    n_total = F.sum("n_rows").over(source_window)
    return (
        events.log()
        .where(F.col("day").isNotNull())
        .groupBy("source", F.datediff("load_day", "day").cast("long").alias("lag_days"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("arrived_share", safe_divide(n_arrived, n_total))
    )
