"""Approximate distinct user counts per offer, using HyperLogLog and theta sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.functions.nulls import all_not_null
from slotwise.operators.pairs import generate_row_pairs
from slotwise.schemas import USER_OFFER_KEYS, USER_OFFER_DAY_KEYS
from slotwise.storage.lake import Lake
from slotwise.storage.scratch import stash

# 2**14 HyperLogLog registers or theta entries give a standard error of about 0.8%.
LOG_SKETCH_SIZE = 14


def reach(events: Events) -> DataFrame:
    """Count rows and approximate distinct users per source and offer.

    Each source also gets a rollup row across all offers, with a null ``value_prop``.
    """
    offer_sketches = (
        events.log()
        .where(all_not_null(USER_OFFER_KEYS))
        .groupBy("source", "value_prop")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("user_id", LOG_SKETCH_SIZE).alias("audience"),
        )
    )
    return offer_sketches.groupingSets(
        [["source", "value_prop"], ["source"]], "source", "value_prop"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("approx_users"),
    )


def store_daily_audiences(lake: Lake, prints: DataFrame) -> DataFrame:
    """Write an HLL sketch of at most 16 KB per offer and day, and return all stored sketches.

    Only the day partitions in ``prints`` are overwritten, so a daily run can pass just the days that changed.
    """
    valid_prints = prints.where(all_not_null(USER_OFFER_DAY_KEYS))
    sketches = valid_prints.groupBy("value_prop", "day").agg(
        F.hll_sketch_agg("user_id", LOG_SKETCH_SIZE).alias("audience")
    )
    table = lake.product("daily_audiences", "day")
    table.replace_partitions(sketches)
    return table.read()


def estimate_rolling_reach(
    daily_audiences: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate distinct users per offer over trailing windows ending on each day that has a sketch."""
    offer_window = Window.partitionBy("value_prop").orderBy("day_no")

    def estimate_users(days: int) -> Column:
        merged_sketch = F.hll_union_agg("audience").over(
            offer_window.rangeBetween(1 - days, 0)
        )
        return F.hll_sketch_estimate(merged_sketch).alias(f"approx_users_{days}d")

    return daily_audiences.withColumn("day_no", F.unix_date("day")).select(
        "value_prop", "day", *map(estimate_users, window_days)
    )


def estimate_audience_overlap(prints: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of offers.

    Theta sketches support direct intersection, which is more accurate than inclusion-exclusion.
    The pairwise join runs on per-offer sketches, not on user rows.
    """
    valid_prints = prints.where(all_not_null(USER_OFFER_KEYS))
    sketches = stash(
        valid_prints.groupBy("value_prop").agg(
            F.theta_sketch_agg("user_id", LOG_SKETCH_SIZE).alias("users")
        )
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.users", "b.users", LOG_SKETCH_SIZE)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.users", "b.users")
    )
    return generate_row_pairs(sketches, "value_prop").select(
        F.col("a.value_prop").alias("offer_a"),
        F.col("b.value_prop").alias("offer_b"),
        union_size.alias("approx_either"),
        F.least(intersection_size, union_size).alias("approx_both"),
    )
