"""Normalize the three event sources to a common flat schema."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.operators.unions import union_all
from slotwise.schemas import AMOUNT_TYPE, DELIVERY_ID_COLUMN, SOURCES
from slotwise.session import get_session_for_size
from slotwise.storage.lake import Lake


def flatten_events(raw_df: DataFrame) -> DataFrame:
    """Flatten ``event_data`` into offer and slot columns, both null if the struct is null. Other columns are kept."""
    other_cols = [
        name for name in raw_df.columns if name not in ("user_id", "event_data")
    ]
    return raw_df.select(
        "user_id", "event_data.value_prop", "event_data.position", *other_cols
    )


def flatten_pays(raw_df: DataFrame) -> DataFrame:
    """Align payment column names and order with the other sources, renaming ``pay_date`` to ``day``."""
    other_cols = [
        name
        for name in raw_df.columns
        if name not in ("user_id", "value_prop", "pay_date")
    ]
    return raw_df.select(
        "user_id", "value_prop", F.col("pay_date").alias("day"), *other_cols
    )


@dataclass(frozen=True)
class Events:
    """Flattened prints and taps (user, offer, position, day) and payments (user, offer, day, total).

    Jobs that depend on arrival time also require a ``load_day`` column in all three DataFrames.
    """

    prints: DataFrame
    taps: DataFrame
    pays: DataFrame

    @classmethod
    def from_raw(cls, prints: DataFrame, taps: DataFrame, pays: DataFrame) -> Events:
        """Create events from batch or streaming DataFrames with the raw table schemas."""
        return cls(flatten_events(prints), flatten_events(taps), flatten_pays(pays))

    @classmethod
    def from_lake(cls, lake: Lake) -> Events:
        """Read the raw tables using a session tuned to the input size."""
        lake = replace(
            lake,
            spark=get_session_for_size(
                lake.spark, sum(lake.raw(name).stored_bytes() for name in SOURCES)
            ),
        )
        return cls.from_raw(
            *(lake.raw(name).read().drop(DELIVERY_ID_COLUMN) for name in SOURCES)
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Events:
        """Apply ``transform`` to each of the three sources."""
        return Events(
            transform(self.prints), transform(self.taps), transform(self.pays)
        )

    def where(self, condition: Column) -> Events:
        """Filter all three sources. The date column is ``day`` in each, including payments."""
        return self.map(lambda df: df.where(condition))

    def loaded_by(self, as_of_date: date) -> Events:
        """Return the events loaded on or before ``as_of_date``."""
        return self.where(F.col("load_day") <= as_of_date)

    def log(self, *sources: str) -> DataFrame:
        """Union the given sources (all by default) and add a ``source`` column.

        A single aggregation over the union replaces a join between the sources. Unlike a join, it
        partially aggregates hot keys before the shuffle.
        """
        union_df = union_all(
            getattr(self, name).withColumn("source", F.lit(name))
            for name in sources or SOURCES
        )
        optional_cols = {
            "position": F.lit(None).cast("long"),
            "total": F.lit(None).cast(AMOUNT_TYPE),
        }
        return union_df.withColumns(
            {
                name: null_col
                for name, null_col in optional_cols.items()
                if name not in union_df.columns
            }
        )
