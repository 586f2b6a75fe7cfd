"""Checks on a training table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.features.history import aggregate_tapped_payment_days
from slotwise.features.training import aggregate_impressions, label, count_matching_taps
from slotwise.functions.nulls import all_not_null
from slotwise.functions.numbers import zero_if_null, sum_amount, sum_if
from slotwise.operators.copies import COPY_COUNT_COLUMN, count_copies
from slotwise.operators.tally import aggregate_events
from slotwise.operators.unions import union_all
from slotwise.periods import Periods
from slotwise.schemas import (
    HISTORY_COLUMNS,
    IMPRESSION_KEYS,
    LABEL_COLUMN,
    PRINTS,
    SLOT_KEYS,
    TAPS,
)


def validate_training_table(training: DataFrame, periods: Periods) -> DataFrame:
    """Return one row per validation rule with the number of rows that fail it.

    A blocking rule can only fail if the build is incorrect. Non-blocking rules monitor known
    data quality issues in the sources.
    """
    copy_count = F.col(COPY_COUNT_COLUMN)

    def count_rows_where(condition: Column) -> Column:
        return sum_if(condition, copy_count)

    rules = [
        (
            "day_outside_week",
            True,
            count_rows_where(F.col("day").isNull() | ~periods.in_label()),
        ),
        (
            "null_feature",
            True,
            count_rows_where(~all_not_null([LABEL_COLUMN, *HISTORY_COLUMNS])),
        ),
        ("null_key", False, count_rows_where(~all_not_null(SLOT_KEYS))),
        (
            "taps_above_prints",
            False,
            count_rows_where(F.col("q_taps_past") > F.col("q_prints_past")),
        ),
        ("negative_amount", False, count_rows_where(F.col("sum_pays_past") < 0)),
        ("repeated_row", False, zero_if_null(F.sum(copy_count - 1))),
    ]
    results = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.lit(is_blocking).alias("is_blocking"),
            zero_if_null(F.sum(copy_count)).alias("n_rows"),
            n_failed.alias("n_failed"),
        )
        for name, is_blocking, n_failed in rules
    ]
    return (
        count_copies(training)
        .agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
    )


def fan_out_by_offer(events: Events, periods: Periods) -> DataFrame:
    """Per offer, how far repeated taps inflate the training table's rows, payment counts and amounts."""
    impressions = aggregate_impressions(events.where(periods.in_label())).withColumn(
        "n_shown", F.col("n_prints")
    )
    payments = aggregate_tapped_payment_days(events.where(periods.in_history()))
    return (
        union_all([label(impressions), payments])
        .groupBy("value_prop")
        .agg(
            zero_if_null(F.sum("n_shown")).alias("n_prints"),
            zero_if_null(F.sum(COPY_COUNT_COLUMN)).alias("n_feature_rows"),
            zero_if_null(F.sum("n_pays")).alias("n_matched_pays"),
            zero_if_null(F.sum("n_pairs")).alias("n_pairs"),
            sum_amount("sum_pays").alias("sum_once"),
            sum_amount("sum_paired").alias("sum_paired"),
        )
    )


def labels_by_wait(
    events: Events, periods: Periods, max_wait_days: int = 7
) -> DataFrame:
    """Report label period completeness for builds run 0 to ``max_wait_days`` days after the pivot.

    ``n_prints`` counts the prints loaded by then and ``n_missing`` those not yet loaded. Of the loaded prints,
    ``n_tapped`` have a matching tap, and ``n_mislabelled`` would be false negatives because their tap arrives later.
    """
    arrives_after = F.col("arrives_after")
    # Delays beyond the maximum wait are equivalent, so clamp them to bound the number of rows per impression.
    days_after_pivot = F.datediff("load_day", F.lit(periods.pivot))
    clamped_delay = F.least(
        F.greatest(days_after_pivot, F.lit(0)), F.lit(max_wait_days + 1)
    ).alias("arrives_after")
    tap_delay = F.min(F.when(count_matching_taps() > 0, arrives_after)).over(
        Window.partitionBy(*IMPRESSION_KEYS)
    )
    arrival_counts = (
        aggregate_events(
            events.log(PRINTS, TAPS).where(periods.in_label()),
            [*IMPRESSION_KEYS, clamped_delay],
        )
        .withColumn("tap_after", tap_delay)
        .where(F.col("n_prints") > 0)
        .groupBy("arrives_after", "tap_after")
        .agg(F.sum("n_prints").alias("n"))
    )
    wait_days, n = F.col("wait_days"), F.col("n")
    return (
        arrival_counts.withColumn(
            "wait_days",
            F.explode(F.sequence(F.lit(0), F.lit(max_wait_days).cast("long"))),
        )
        .groupBy("wait_days")
        .agg(
            sum_if(arrives_after <= wait_days, n).alias("n_prints"),
            sum_if(arrives_after > wait_days, n).alias("n_missing"),
            sum_if(
                (arrives_after <= wait_days) & (F.col("tap_after") <= wait_days), n
            ).alias("n_tapped"),
            sum_if(
                (arrives_after <= wait_days) & (F.col("tap_after") > wait_days), n
            ).alias("n_mislabelled"),
        )
    )
