"""Checks for duplicate rows and for corrections delivered as reloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.operators.unions import union_all
from slotwise.schemas import IMPRESSION_KEYS
from slotwise.sources.reloads import get_latest_reloads


def repeated_rows(events: Events) -> DataFrame:
    """Return total, distinct and redelivered row counts and the maximum copies of any row, per source and day."""
    dedup_keys = ["source", *IMPRESSION_KEYS, "total"]
    duplicate_groups = (
        events.log()
        .groupBy(*dedup_keys, "load_day")
        .count()
        .groupBy(*dedup_keys)
        .agg(
            F.sum("count").alias("size"),
            F.min_by("count", "load_day").alias("in_first_load"),
        )
    )
    return duplicate_groups.groupBy("source", "day").agg(
        F.sum("size").alias("n_rows"),
        F.count("*").alias("n_distinct"),
        F.sum(F.col("size") - F.col("in_first_load")).alias("n_resent"),
        F.max("size").alias("max_copies"),
    )


def diff_reloads(stored: DataFrame, reloads: DataFrame) -> DataFrame:
    """Return rows whose count would change if ``reloads`` were applied to ``stored``. Both must be flattened."""
    reloaded_days, replacements = get_latest_reloads(reloads)
    tagged_dfs = [
        stored.where(F.col("day").isin(reloaded_days)).withColumn(
            "is_stored", F.lit(True)
        ),
        replacements.withColumn("is_stored", F.lit(False)),
    ]
    n_before = F.col("n_before")
    n_after = F.col("n_after")
    return (
        union_all(tagged_dfs)
        .groupBy(*IMPRESSION_KEYS)
        .agg(
            F.count_if("is_stored").alias("n_before"),
            F.count_if(~F.col("is_stored")).alias("n_after"),
        )
        .where(n_before != n_after)
        .withColumn(
            "change",
            F.when(n_before == 0, "added")
            .when(n_after == 0, "removed")
            .otherwise("recounted"),
        )
    )
