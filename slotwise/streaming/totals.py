"""Running totals, maintained in Spark's state store and written to tables.

Streaming aggregations use map-side partial aggregation like batch ones, so a hot key costs one state entry.
Update mode also writes incomplete days and corrects them as late rows arrive.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.functions.dates import to_utc_date
from slotwise.functions.nulls import all_not_null
from slotwise.functions.numbers import safe_divide, sum_amount
from slotwise.operators.tally import is_source, aggregate_events
from slotwise.schemas import USER_OFFER_KEYS, PAYS, PRINTS, TAPS
from slotwise.storage.lake import Lake
from slotwise.streaming.loads import (
    EVENT_TIME,
    is_on_time,
    filter_on_time_with_watermark,
)
from slotwise.streaming.runner import (
    UPDATE,
    Flow,
    append_flow,
    batch_name,
    run_available_now,
    with_batch_id,
    upsert_flow,
)

BATCHES_PER_FOLD = 30


def update_daily_counts(lake: Lake, streams: Events) -> DataFrame:
    """Upsert on-time print and tap counts per day, offer and position; other rows go to ``daily_counts_untimely``."""
    keys = ["day", "value_prop", "position"]
    counts = aggregate_events(
        filter_on_time_with_watermark(streams).log(PRINTS, TAPS), [EVENT_TIME, *keys]
    )
    metrics = counts.select(
        *keys, "n_prints", "n_taps", safe_divide("n_taps", "n_prints").alias("tap_rate")
    )
    untimely = streams.log(PRINTS, TAPS).where(~is_on_time()).drop("total")
    table = lake.product("daily_counts", "day")
    run_available_now(
        lake,
        upsert_flow(metrics, table, keys),
        append_flow(untimely, lake.audit("daily_counts_untimely")),
    )
    return table.read()


def update_sliding_revenue(lake: Lake, streams: Events) -> DataFrame:
    """Upsert on-time payment counts and revenue per offer over a seven-day window that slides daily."""
    windowed_revenue = (
        filter_on_time_with_watermark(streams)
        .pays.groupBy(F.window(EVENT_TIME, "7 days", "1 day"), "value_prop")
        .agg(F.count("*").alias("n_pays"), sum_amount("total").alias("revenue"))
        .select(
            F.date_sub(to_utc_date("window.end"), 1).alias("last_day"),
            "value_prop",
            "n_pays",
            "revenue",
        )
    )
    table = lake.product("sliding_revenue", "last_day")
    run_available_now(
        lake, upsert_flow(windowed_revenue, table, ["last_day", "value_prop"])
    )
    return table.read()


def update_user_offer_totals(lake: Lake, streams: Events) -> DataFrame:
    """Update lifetime totals and the latest day of each event type per user and offer.

    Late rows are always accepted, so there is no watermark, and arrival order does not matter. Each
    micro-batch appends only the keys it changed, and superseded rows are compacted away every
    ``BATCHES_PER_FOLD`` batches. Between compactions, read the table with :func:`user_offer_totals`.
    """
    last_day_columns = {
        PRINTS: "last_print_day",
        TAPS: "last_tap_day",
        PAYS: "last_pay_day",
    }
    last_day_aggs = [
        F.max(F.when(is_source(source), F.col("day"))).alias(column)
        for source, column in last_day_columns.items()
    ]
    totals = aggregate_events(
        streams.log().where(all_not_null(USER_OFFER_KEYS)),
        USER_OFFER_KEYS,
        *last_day_aggs,
    )
    table = lake.product("user_offer_totals")
    table.create(with_batch_id(totals, 0).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append_once(batch_name(batch_id), with_batch_id(batch_df, batch_id))
        if (batch_id + 1) % BATCHES_PER_FOLD == 0:
            table.rewrite(_get_latest_records, change=f"fold-{batch_id}")

    run_available_now(lake, Flow(table.name, totals, write_batch, UPDATE))
    return user_offer_totals(lake)


def user_offer_totals(lake: Lake) -> DataFrame:
    """Return the current totals: the row with the highest ``batch_id`` for each user and offer."""
    return _get_latest_records(lake.product("user_offer_totals").read()).drop(
        "batch_id"
    )


def _get_latest_records(rows: DataFrame) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*USER_OFFER_KEYS).orderBy(F.desc("batch_id"))
    )
    return rows.withColumn("age", row_number).where(F.col("age") == 1).drop("age")
