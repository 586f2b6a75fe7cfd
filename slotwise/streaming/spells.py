"""Grouping each user's arriving prints into spells of activity."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.storage.lake import Lake
from slotwise.storage.scratch import stashed
from slotwise.streaming.loads import earliest_open_day, is_on_time
from slotwise.streaming.runner import Flow, run_available_now

MAX_GAP_DAYS = 3

_SESSION_COLUMNS = ["user_id", "first_day", "last_day", "n_days", "n_prints"]


def update_spells(lake: Lake, streams: Events) -> DataFrame:
    """Keep every user's spells: runs of timely print days with at most three days from one to the next.

    Session windows publish nothing until a session has closed, and cannot count distinct days. So
    open spells are carried between batches as *pieces*: one per day that can still get rows, and one
    for all of a spell's settled days. A late row that bridges two spells joins their pieces.

    The table is partitioned by the load that closed a spell. A batch writes the spells that it
    closes and replaces the partition of the open ones; older spells are not touched again.
    """
    prints = streams.prints.where(is_on_time() & F.col("user_id").isNotNull())
    table = lake.product("activity_spells", "closed_on")
    open_pieces = lake.state("activity_spells_open_pieces")
    table.create(
        _to_partial_sessions(prints)
        .select(*_SESSION_COLUMNS, F.col("load_day").alias("closed_on"))
        .schema
    )

    def extend(batch: DataFrame, batch_id: int) -> None:
        new = _to_partial_sessions(batch)
        carried = open_pieces.read(batch_id - 1) if batch_id else new.limit(0)
        latest_load = _get_latest_load_day(carried, new)
        if latest_load is None:
            open_pieces.write(batch_id, carried)
            return
        horizon = earliest_open_day(latest_load)
        with stashed(_assign_sessions(carried.unionByName(new))) as pieces:
            is_closed = F.date_add("spell_end", MAX_GAP_DAYS) < horizon
            spells = _merge_partial_sessions(
                pieces.withColumn("closed_on", F.when(is_closed, latest_load)),
                "closed_on",
            )
            table.replace_partitions(spells.select(*_SESSION_COLUMNS, "closed_on"))
            unsettled_day = F.when(F.col("first_day") >= horizon, F.col("first_day"))
            still_open = _merge_partial_sessions(
                pieces.where(~is_closed).withColumn("unsettled_day", unsettled_day),
                "unsettled_day",
            )
            open_pieces.write(
                batch_id, still_open.select(*_SESSION_COLUMNS, "load_day")
            )

    run_available_now(lake, Flow("activity_spells", prints, extend))
    return table.read().drop("closed_on")


def _to_partial_sessions(prints: DataFrame) -> DataFrame:
    one = F.lit(1).cast("long")
    return prints.select("user_id", "day", "day", one, one, "load_day").toDF(
        *_SESSION_COLUMNS, "load_day"
    )


def _get_latest_load_day(carried: DataFrame, new: DataFrame) -> date | None:
    """The newest load so far. Its rows are always among the open pieces, so it needs no record of its own."""
    (before,) = carried.agg(F.max("load_day")).first()
    first, last = new.agg(F.min("load_day"), F.max("load_day")).first()
    if before and first and first < before:
        raise ValueError(
            f"the load of {first} came after that of {before}, whose spells are already closed"
        )
    return last or before


def _assign_sessions(pieces: DataFrame) -> DataFrame:
    """Merge the pieces of the same day and give each the ``spell_end`` of its spell."""
    merged = pieces.groupBy("user_id", "first_day", "last_day", "n_days").agg(
        F.sum("n_prints").alias("n_prints"), F.max("load_day").alias("load_day")
    )
    newest_first = Window.partitionBy("user_id").orderBy(F.desc("first_day"))
    goes_on = (
        F.datediff(F.lag("first_day").over(newest_first), "last_day") <= MAX_GAP_DAYS
    )
    ends = merged.withColumn(
        "spell_end", F.when(goes_on, None).otherwise(F.col("last_day"))
    )
    return ends.withColumn("spell_end", F.min("spell_end").over(newest_first))


def _merge_partial_sessions(pieces: DataFrame, apart: str) -> DataFrame:
    """Join the pieces of each spell that agree in the column ``apart``."""
    return pieces.groupBy("user_id", "spell_end", apart).agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("n_days").alias("n_days"),
        F.sum("n_prints").alias("n_prints"),
        F.max("load_day").alias("load_day"),
    )
