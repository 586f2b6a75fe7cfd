"""Test row-level jobs on skewed data, where duplicates of one row make up a third of a source."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise import Events, build_features
from slotwise.dataset import PERIODS
from slotwise.features.rolling import recency_features, rolling_features
from slotwise.payments.attribution import credit_last_tap, join_same_day_taps
from slotwise.quality.traffic import unmatched_taps
from tests.builders import largest_task_share, setting

JOBS = {
    "training table": lambda events: build_features(events, PERIODS),
    "rolling history": rolling_features,
    "recency": recency_features,
    "orphan taps": unmatched_taps,
    "same-day pairs": lambda events: join_same_day_taps(events.pays, events.taps),
    "last tap": credit_last_tap,
}


@pytest.fixture
def events(spark) -> Events:
    def make_skewed_df(hot_user: int) -> DataFrame:
        return spark.range(90_000).selectExpr(
            f"if(id % 3 = 0, {hot_user}, id) AS user_id",
            "'one offer' AS value_prop",
            "id AS serial",
            "0L AS position",
            "DATE '2020-11-25' AS day",
            "CAST(1 AS DECIMAL(18, 2)) AS total",
        )

    prints_df = make_skewed_df(hot_user=1)
    taps_df = make_skewed_df(hot_user=-1)
    return Events(
        prints_df.drop("total"), taps_df.drop("total"), prints_df.drop("position")
    )


@pytest.mark.parametrize("job", JOBS)
def test_duplicate_rows_are_distributed_across_tasks(spark, events, job, capsys):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result_df = JOBS[job](events)
        assert largest_task_share(result_df) < 0.25
        result_df.explain()
    plan = capsys.readouterr().out
    assert [
        node
        for node in ("Broadcast", "Cartesian", "SinglePartition", "Python")
        if node in plan
    ] == []


@pytest.mark.parametrize("job", ["same-day pairs", "last tap"])
def test_hot_key_with_distinct_amounts_is_distributed_across_tasks(spark, events, job):
    pays_df = events.pays.withColumn("total", F.col("serial").cast("decimal(18, 2)"))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            largest_task_share(JOBS[job](Events(events.prints, events.taps, pays_df)))
            < 0.25
        )
