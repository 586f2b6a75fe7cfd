"""Builders for small, inline test inputs."""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotwise.events import Events
from slotwise.schemas import (
    FILE_LINES_SCHEMA,
    FILE_LISTING_SCHEMA,
    PAYS,
    PRINTS,
    RAW_EVENT_SCHEMA,
    RAW_PAY_SCHEMA,
    TAPS,
)
from slotwise.sources.deliveries import DeliveryArchive

PAYS_HEADER = "pay_date,total,user_id,value_prop"


def nov(day: int) -> date:
    """Return the given day of November 2020; values outside 1 to 30 roll over into October or December."""
    return date(2020, 11, 1) + timedelta(days=day - 1)


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def _resolve_load_day(day: date | None, load_day: date | None) -> date:
    return load_day or (day or nov(1)) + timedelta(days=1)


def make_event(
    user: int | None,
    offer: str | None,
    position: int | None,
    day: date | None,
    load_day=None,
) -> tuple:
    """Build a raw print or tap row. ``load_day`` defaults to the day after the event."""
    return (
        day,
        {"position": position, "value_prop": offer},
        user,
        _resolve_load_day(day, load_day),
    )


def make_payment(
    user: int | None,
    offer: str | None,
    total: str | None,
    day: date | None,
    load_day=None,
) -> tuple:
    return day, total and Decimal(total), user, offer, _resolve_load_day(day, load_day)


def make_raw_tables(
    spark: SparkSession, prints=(), taps=(), pays=()
) -> dict[str, DataFrame]:
    return {
        PRINTS: make_df(spark, prints, RAW_EVENT_SCHEMA),
        TAPS: make_df(spark, taps, RAW_EVENT_SCHEMA),
        PAYS: make_df(spark, pays, RAW_PAY_SCHEMA),
    }


def make_events(spark: SparkSession, prints=(), taps=(), pays=()) -> Events:
    return Events.from_raw(**make_raw_tables(spark, prints, taps, pays))


def make_json_line(
    user: int | None,
    offer: str | None,
    position: int | None,
    day: date | None,
    **extra_fields: object,
) -> str:
    record = {
        "day": day and str(day),
        "event_data": {"position": position, "value_prop": offer},
        "user_id": user,
    }
    return json.dumps(record | extra_fields)


class DeliveryFile(NamedTuple):
    source: str
    path: str
    lines: Sequence[str]
    delivered: date = nov(30)
    environment: str = "prd"


def make_archive_rows(files: Sequence[DeliveryFile]) -> tuple[list[tuple], list[tuple]]:
    """Build the listing rows and line rows for ``files``, assigning sequential file ids from 1."""
    listing = [
        (
            file_id,
            file.environment,
            file.source,
            file.path,
            datetime.fromisoformat(f"{file.delivered} 00:30"),
        )
        for file_id, file in enumerate(files, 1)
    ]
    lines = [
        (file_id, *line)
        for file_id, file in enumerate(files, 1)
        for line in enumerate(file.lines, 1)
    ]
    return listing, lines


def make_archive(spark: SparkSession, *files: DeliveryFile) -> DeliveryArchive:
    listing, lines = make_archive_rows(files)
    return DeliveryArchive(
        make_df(spark, listing, FILE_LISTING_SCHEMA),
        make_df(spark, lines, FILE_LINES_SCHEMA),
    )


def write_delivery_file(folder: Path, name: str, *lines: str) -> None:
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def list_data_files(path: str) -> set[Path]:
    """List the Parquet files under ``path``. Names are unique per write job, so an unchanged set means no rewrite."""
    return set(Path(path).rglob("*.parquet"))


@contextmanager
def stopping_at(
    target_class: type, method: str, when=lambda *args, **kwargs: True
) -> Iterator[None]:
    """Simulate a crash on entering ``method`` with matching arguments, and expect the block to fail."""
    original = getattr(target_class, method)

    def inject_failure(*args, **kwargs):
        if when(*args, **kwargs):
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(target_class, method, inject_failure)
        yield


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of ``df``."""
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)
