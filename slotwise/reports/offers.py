"""Offer performance reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.functions.dates import week_start
from slotwise.functions.nulls import all_not_null
from slotwise.functions.numbers import safe_divide, sum_amount
from slotwise.operators.pairs import count_cooccurrences
from slotwise.operators.tally import aggregate_events
from slotwise.schemas import USER_OFFER_KEYS, USER_OFFER_DAY_KEYS, PRINTS, TAPS
from slotwise.storage.scratch import stash


def aggregate_exposures(event_log: DataFrame) -> DataFrame:
    """Aggregate events by user, offer and day across all slots, keeping groups with at least one print."""
    return aggregate_events(
        event_log.where(all_not_null(USER_OFFER_DAY_KEYS)), USER_OFFER_DAY_KEYS
    ).where(F.col("n_prints") > 0)


def funnel(events: Events) -> DataFrame:
    """Compute user counts at each funnel stage (print, tap, payment) and the resulting revenue, per day and offer."""
    is_tapped = F.col("n_taps") > 0
    is_converted = is_tapped & (F.col("n_pays") > 0)
    return (
        aggregate_exposures(events.log())
        .groupBy("day", "value_prop")
        .agg(
            F.count("*").alias("n_shown"),
            F.count_if(is_tapped).alias("n_tapped"),
            F.count_if(is_converted).alias("n_paid"),
            sum_amount(F.when(is_converted, F.col("sum_pays"))).alias("revenue"),
        )
    )


def weekly_trend(events: Events) -> DataFrame:
    """Return each offer's weekly tap rate, its tap rate in the previous calendar week, and its rank by taps."""
    event_log = events.log(PRINTS, TAPS).where(all_not_null(["day", "value_prop"]))
    weekly_counts = aggregate_events(
        event_log, [week_start("day").alias("week_start"), "value_prop"]
    ).where(F.col("n_prints") > 0)
    previous_week_window = (
        Window.partitionBy("value_prop")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    rank_window = Window.partitionBy("week_start").orderBy(F.desc("n_taps"))
    tap_rate = safe_divide("n_taps", "n_prints")
    return weekly_counts.select(
        "week_start",
        "value_prop",
        "n_prints",
        "n_taps",
        tap_rate.alias("tap_rate"),
        F.max(tap_rate).over(previous_week_window).alias("previous_tap_rate"),
        F.rank().over(rank_window).cast("long").alias("tap_rank"),
    )


def fatigue(events: Events) -> DataFrame:
    """Compute each offer's tap rate by exposure number, where exposure N is the Nth day a user sees the offer."""
    exposure_no = (
        F.row_number()
        .over(Window.partitionBy(*USER_OFFER_KEYS).orderBy("day"))
        .cast("long")
    )
    return (
        aggregate_exposures(events.log(PRINTS, TAPS))
        .withColumn("exposure_no", exposure_no)
        .groupBy("value_prop", "exposure_no")
        .agg(
            F.count("*").alias("n_users"),
            F.count_if(F.col("n_taps") > 0).alias("n_tapped"),
        )
        .withColumn("tap_rate", safe_divide("n_tapped", "n_users"))
    )


def get_distinct_tappers(taps: DataFrame) -> DataFrame:
    """Return the distinct, non-null (user, offer) pairs in ``taps``."""
    return stash(
        taps.where(all_not_null(USER_OFFER_KEYS)).select(*USER_OFFER_KEYS).distinct()
    )


def count_shared_tappers(tappers: DataFrame) -> DataFrame:
    """Return user counts ``n_a``, ``n_b`` and ``n_both`` for each offer pair with a shared tapper, in both orders."""
    cooccurrences = stash(
        count_cooccurrences(
            tappers, ["user_id"], "value_prop", F.lit(True), F.lit(True)
        )
    )
    pair_counts = cooccurrences.toDF("offer_a", "offer_b", "n_both")
    offer_counts = cooccurrences.where(F.col("left") == F.col("right")).select(
        "left", "n_groups"
    )
    return (
        pair_counts.where(F.col("offer_a") != F.col("offer_b"))
        .join(offer_counts.toDF("offer_a", "n_a"), "offer_a")
        .join(offer_counts.toDF("offer_b", "n_b"), "offer_b")
        .select("offer_a", "offer_b", "n_a", "n_b", "n_both")
    )


def compute_affinity(taps: DataFrame) -> DataFrame:
    """Find offer pairs tapped by the same users. ``lift`` is observed overlap over that expected under independence."""
    tappers = get_distinct_tappers(taps)
    n_users = tappers.agg(F.count_distinct("user_id")).scalar()
    lift = safe_divide("n_both", "n_a") / safe_divide("n_b", n_users)
    return (
        count_shared_tappers(tappers)
        .where(F.col("offer_a") < F.col("offer_b"))
        .withColumn("lift", lift)
    )
