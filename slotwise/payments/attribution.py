"""Attribute payments to the taps and prints that led to them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.functions.nulls import all_not_null
from slotwise.functions.numbers import safe_divide, sum_amount
from slotwise.operators.copies import COPY_COUNT_COLUMN, count_copies, repeat_rows
from slotwise.operators.joins import is_hot_key, join_with_salting
from slotwise.operators.tally import aggregate_events
from slotwise.schemas import (
    IMPRESSION_KEYS,
    USER_OFFER_KEYS,
    USER_OFFER_DAY_KEYS,
    PAYS,
    TAPS,
)


def join_same_day_taps(pays_df: DataFrame, taps_df: DataFrame) -> DataFrame:
    """Join each payment to every tap with the same user, offer and day.

    Either input may be raw or already have copy counts. Duplicates are collapsed before the join and
    expanded afterwards, so the join sees one row per amount and position for each key. A shared user ID
    can still have many distinct amounts in a day, so hot keys are salted across tasks.
    """
    pay_counts_df = count_copies(
        pays_df, *USER_OFFER_DAY_KEYS, "total"
    ).withColumnRenamed(COPY_COUNT_COLUMN, "n_pays")
    tap_counts_df = count_copies(taps_df, *IMPRESSION_KEYS).withColumnRenamed(
        COPY_COUNT_COLUMN, "n_taps"
    )
    n_pairs = F.col("n_pays") * F.col("n_taps")
    pairs_df = join_with_salting(
        pay_counts_df,
        tap_counts_df,
        USER_OFFER_DAY_KEYS,
        is_hot_key(pays_df, USER_OFFER_DAY_KEYS),
        spread_by="total",
    )
    return repeat_rows(
        pairs_df.select(
            *USER_OFFER_DAY_KEYS, "position", "total", n_pairs.alias(COPY_COUNT_COLUMN)
        )
    )


def revenue_by_channel(events: Events) -> DataFrame:
    """Aggregate daily payments per offer and channel: tapped, shown without a tap, or unexposed."""
    channel = (
        F.when(~all_not_null(USER_OFFER_DAY_KEYS), "unexposed")
        .when(F.col("n_taps") > 0, "tapped")
        .when(F.col("n_prints") > 0, "shown")
        .otherwise("unexposed")
    )
    return (
        aggregate_events(events.log(), USER_OFFER_DAY_KEYS)
        .where(F.col("n_pays") > 0)
        .groupBy(F.col("day").alias("pay_date"), "value_prop", channel.alias("channel"))
        .agg(
            F.sum("n_pays").alias("n_pays"),
            F.count("user_id").alias("n_payers"),
            sum_amount("sum_pays").alias("revenue"),
        )
    )


def credit_last_tap(events: Events, window_days: int = 7) -> DataFrame:
    """Return every payment with the user's latest tap on the offer, if any, up to ``window_days`` earlier.

    Ties between taps on the same day are broken by lowest position.
    """
    log_df = events.log(TAPS, PAYS).where(all_not_null(USER_OFFER_DAY_KEYS))
    daily_df = aggregate_events(
        log_df, USER_OFFER_DAY_KEYS, F.min("position").alias("position")
    )
    tap = F.struct(
        F.col("day").alias("tap_day"), F.col("position").alias("tap_position")
    )
    running_window = (
        Window.partitionBy(*USER_OFFER_KEYS)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last_tap_df = (
        daily_df.withColumn(
            "tap",
            F.last(F.when(F.col("n_taps") > 0, tap), ignorenulls=True).over(
                running_window
            ),
        )
        .where(F.col("n_pays") > 0)
        .select(
            *USER_OFFER_DAY_KEYS,
            "tap.*",
            F.datediff("day", "tap.tap_day").cast("long").alias("lag_days")
        )
        .where(F.col("lag_days") <= window_days)
    )
    pay_counts_df = count_copies(events.pays, *USER_OFFER_DAY_KEYS, "total")
    is_hot = is_hot_key(events.pays, USER_OFFER_DAY_KEYS)
    attributed_df = join_with_salting(
        pay_counts_df,
        last_tap_df,
        USER_OFFER_DAY_KEYS,
        is_hot,
        spread_by="total",
        how="left",
    )
    return repeat_rows(attributed_df).withColumnRenamed("day", "pay_date")


def credit_all_taps(events: Events, window_days: int = 7) -> DataFrame:
    """Split each payment evenly across taps up to ``window_days`` earlier, and sum the credit per offer and position.

    This linear attribution avoids joining payments to taps. A lookback window gives the credit per tap
    from each day's payments, and a lookahead window sums that credit for each tap.
    """
    day_window = Window.partitionBy(*USER_OFFER_KEYS).orderBy("day_no")
    lookback_tap_count = F.sum("n_taps").over(day_window.rangeBetween(-window_days, 0))
    lookahead_window = day_window.rangeBetween(0, window_days)
    return (
        aggregate_events(
            events.log(TAPS, PAYS).where(all_not_null(USER_OFFER_DAY_KEYS)),
            IMPRESSION_KEYS,
        )
        .withColumn("day_no", F.unix_date("day"))
        .withColumn("sharers", lookback_tap_count)
        .withColumns(
            {
                "pays": F.col("n_taps")
                * F.sum(safe_divide("n_pays", "sharers")).over(lookahead_window),
                "revenue": F.col("n_taps")
                * F.sum(safe_divide("sum_pays", "sharers")).over(lookahead_window),
            }
        )
        .where(F.col("pays") > 0)
        .groupBy("value_prop", "position")
        .agg(
            F.sum("pays").alias("credited_pays"),
            F.sum("revenue").alias("credited_revenue"),
        )
    )
