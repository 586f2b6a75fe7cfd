"""Payer analytics: conversion curves, top payers and RFM scores."""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.functions.nulls import all_not_null
from slotwise.functions.numbers import safe_divide, sum_amount
from slotwise.operators.ranks import with_cumulative_weight
from slotwise.operators.tally import aggregate_events
from slotwise.schemas import (
    AMOUNT_SUM_TYPE,
    USER_OFFER_KEYS,
    USER_OFFER_DAY_KEYS,
    PAYS,
    TAPS,
)
from slotwise.storage.scratch import stash


def compute_conversion_curves(events: Events, pivot: date) -> DataFrame:
    """Compute each offer's Kaplan-Meier cumulative conversion rate by days since the user's first tap.

    Users who have not paid before ``pivot`` are right-censored at the end of the observation period.
    """
    day = F.col("day")
    daily_df = aggregate_events(
        events.log(TAPS, PAYS).where(all_not_null(USER_OFFER_KEYS) & (day < pivot)),
        USER_OFFER_DAY_KEYS,
    )
    observations_df = (
        daily_df.withColumn(
            "start",
            F.min(F.when(F.col("n_taps") > 0, day)).over(
                Window.partitionBy(*USER_OFFER_KEYS)
            ),
        )
        .where(day >= F.col("start"))
        .groupBy(*USER_OFFER_KEYS, "start")
        .agg(F.min(F.when(F.col("n_pays") > 0, day)).alias("paid_on"))
    )
    duration = F.datediff(
        F.coalesce("paid_on", F.date_sub(F.lit(pivot), 1)), "start"
    ).cast("long")
    lag_asc_window = Window.partitionBy("value_prop").orderBy("lag_days")
    lag_desc_window = Window.partitionBy("value_prop").orderBy(F.desc("lag_days"))
    return (
        observations_df.groupBy("value_prop", duration.alias("lag_days"))
        .agg(F.count("*").alias("n_ended"), F.count("paid_on").alias("n_converted"))
        .select(
            "value_prop",
            "lag_days",
            F.sum("n_ended").over(lag_desc_window).alias("n_at_risk"),
            "n_converted",
        )
        .where(F.col("n_converted") > 0)
        .withColumn(
            "converted_share",
            1
            - F.product(1 - safe_divide("n_converted", "n_at_risk")).over(
                lag_asc_window
            ),
        )
    )


def get_top_payers(pays_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each offer's ``top_n`` payers by amount, with their share of its revenue.

    Spark applies the rank limit in each task before the shuffle, so no single task has to rank all of an offer's payers.
    """
    valid_df = pays_df.where(all_not_null(USER_OFFER_KEYS))
    payers_df = valid_df.groupBy(*USER_OFFER_KEYS).agg(
        F.count("*").alias("n_pays"), sum_amount("total").alias("amount")
    )
    revenue_df = valid_df.groupBy("value_prop").agg(
        sum_amount("total").alias("revenue")
    )
    rank_window = Window.partitionBy("value_prop").orderBy(F.desc("amount"), "user_id")
    top_payers_df = payers_df.withColumn(
        "payer_rank", F.row_number().over(rank_window)
    ).where(F.col("payer_rank") <= top_n)
    return top_payers_df.join(revenue_df, "value_prop").select(
        "value_prop",
        F.col("payer_rank").cast("long"),
        "user_id",
        "n_pays",
        "amount",
        safe_divide("amount", "revenue").alias("revenue_share"),
    )


def compute_rfm_scores(pays_df: DataFrame, pivot: date, levels: int = 5) -> DataFrame:
    """Score each payer from 1 to ``levels`` on recency, frequency and amount, by the share of payers ranked lower.

    Each metric has at most ``levels - 1`` quantile thresholds. They are computed exactly from a histogram
    and applied as literals, which avoids a global sort of payers and gives ties the same score.
    """
    payers_df = stash(
        pays_df.where(F.col("user_id").isNotNull() & (F.col("day") < pivot))
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(pivot), F.max("day")).cast("long").alias("recency_days"),
            F.count("*").alias("n_pays"),
            sum_amount("total").alias("amount"),
        )
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("n_pays"),
        "amount_score": F.col("amount"),
    }
    thresholds = _compute_score_thresholds(payers_df, metrics, levels)

    def compute_score(name: str) -> Column:
        threshold_flags = [
            (metrics[name] >= threshold).cast("long")
            for threshold in thresholds.get(name, [])
        ]
        return sum(threshold_flags, F.lit(1).cast("long"))

    return payers_df.withColumns({name: compute_score(name) for name in metrics})


def _compute_score_thresholds(
    payers_df: DataFrame, metrics: Mapping[str, Column], levels: int
) -> dict[str, list[Decimal]]:
    """Return each score's minimum metric value for every level above 1, omitting levels that no payer reaches."""
    metrics_df = payers_df.select(
        *(metric.cast(AMOUNT_SUM_TYPE).alias(name) for name, metric in metrics.items())
    )
    histogram_df = stash(
        metrics_df.unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    n_below = F.col("weight_below")
    n_total = F.col("weight_total")
    threshold_exprs = [
        F.min(F.when(levels * n_below >= level * n_total, F.col("merit")))
        for level in range(1, levels)
    ]
    ranked_df = with_cumulative_weight(histogram_df, ["score"], "merit", "count")
    return dict(
        ranked_df.groupBy("score")
        .agg(F.array_compact(F.array(*threshold_exprs)))
        .collect()
    )
