"""Active user and cohort retention reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.functions.dates import week_start
from slotwise.functions.nulls import all_not_null
from slotwise.functions.numbers import safe_divide
from slotwise.operators.tally import aggregate_events
from slotwise.schemas import PRINTS, TAPS

_ARRIVAL = 0


def active_users(events: Events, spans: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Compute exact distinct user counts over trailing windows of ``spans`` days, per source and day with activity.

    Each active day starts an interval that ends after the span or on the user's next active day, whichever
    comes first. A running sum of interval starts minus ends gives the count, which avoids duplicating
    each row for every window that contains it.
    """
    user_days = (
        events.log()
        .where(all_not_null(["user_id", "day"]))
        .select("source", "user_id", "day")
        .distinct()
    )
    next_day = F.lead("day").over(
        Window.partitionBy("source", "user_id").orderBy("day")
    )

    def build_boundary(day: Column, span: int) -> Column:
        return F.struct(day.alias("day"), F.lit(span).alias("span"))

    start = build_boundary(F.col("day"), _ARRIVAL)
    ends = [
        build_boundary(F.least(F.date_add("day", span), "next_day"), span)
        for span in spans
    ]
    boundaries = user_days.withColumn("next_day", next_day).select(
        "source", F.inline(F.array(start, *ends))
    )
    daily_counts = boundaries.groupBy("source", "day").agg(
        F.count_if(F.col("span") == _ARRIVAL).alias("arrived"),
        *(F.count_if(F.col("span") == span).alias(f"left_{span}") for span in spans),
    )
    running_window = Window.partitionBy("source").orderBy("day")
    user_counts = {
        f"users_{span}d": F.sum(F.col("arrived") - F.col(f"left_{span}")).over(
            running_window
        )
        for span in spans
    }
    return (
        daily_counts.withColumns(user_counts)
        .where(F.col("arrived") > 0)
        .select("source", "day", *user_counts)
    )


def retention(events: Events) -> DataFrame:
    """Compute weekly active users, tapping users and retention for cohorts defined by the week of first print."""
    event_log = events.log(PRINTS, TAPS).where(all_not_null(["user_id", "day"]))
    active_weeks = aggregate_events(
        event_log, ["user_id", week_start("day").alias("week")]
    ).where(F.col("n_prints") > 0)
    cohorts = (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("long").alias("week_no"),
        )
        .agg(
            F.count("*").alias("n_active"),
            F.count_if(F.col("n_taps") > 0).alias("n_tapping"),
        )
    )
    cohort_size = F.first("n_active").over(
        Window.partitionBy("cohort_week").orderBy("week_no")
    )
    cohort_counts = cohorts.select(
        "cohort_week",
        "week_no",
        cohort_size.alias("cohort_size"),
        "n_active",
        "n_tapping",
    )
    return cohort_counts.withColumn("retention", safe_divide("n_active", "cohort_size"))
