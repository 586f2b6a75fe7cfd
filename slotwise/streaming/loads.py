"""Read daily loads as streams and handle late data."""

from collections.abc import Iterator, Mapping
from datetime import date, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.functions.dates import to_utc_midnight
from slotwise.operators.unions import union_all
from slotwise.periods import as_date
from slotwise.schemas import RAW_SCHEMAS, SOURCES
from slotwise.session import (
    SHUFFLE_PARTITIONS,
    get_parallelism,
    map_concurrently,
    create_isolated_session,
)
from slotwise.storage.files import FileSystem
from slotwise.storage.lake import Lake
from slotwise.storage.table import Table, get_partition_values

MAX_LAG_DAYS = 7
EVENT_TIME = "event_time"
BYTES_PER_BATCH = 64 << 30

# State grows with the number of users, so use RocksDB with changelog checkpointing. No job emits
# output when the watermark advances, so state eviction can wait for the next batch that has data.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def read_loads(
    spark: SparkSession, folder: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> Events:
    """Stream the raw Parquet files that arrive under ``<folder>/<source>`` in ``load_day`` order.

    A micro-batch reads each source's oldest unprocessed files, up to ``bytes_per_batch`` but at least one file.
    The streams use an isolated session, whose shuffle partition count permanently fixes the number of state stores.
    """
    session = create_isolated_session(
        spark, {**STREAM_DEFAULTS, SHUFFLE_PARTITIONS: str(get_parallelism(spark))}
    )

    def read_stream(name: str) -> DataFrame:
        FileSystem(spark, folder).make_folder(f"{folder}/{name}")
        reader = session.readStream.options(
            maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
        )
        return reader.schema(RAW_SCHEMAS[name]).parquet(f"{folder}/{name}")

    return Events.from_raw(*map(read_stream, SOURCES))


def publish_load(lake: Lake, load_day: date | str, folder: str) -> None:
    """Publish a completed load from the raw tables to the streams under ``folder``. Idempotent."""
    load_day = as_date(load_day, "load day")

    def publish_source(name: str) -> None:
        load_df = (
            lake.raw(name)
            .read()
            .where(F.col("load_day") == load_day)
            .select(RAW_SCHEMAS[name].names)
        )
        Table(lake.spark, f"{folder}/{name}").append_once(
            f"load-{load_day}", load_df.hint("rebalance")
        )

    map_concurrently(lake.spark, publish_source, SOURCES)


def replay_loads(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str, steps: int
) -> Iterator[Events]:
    """Replay raw tables into the streams under ``folder`` in ``load_day`` order, split into ``steps`` chunks.

    Yields the streams after each chunk so that a job can process it. Use this to backfill a new
    streaming job.
    """
    load_days = sorted(
        get_partition_values(
            union_all(df.select("load_day") for df in tables.values()), "load_day"
        )
    )
    streams = read_loads(spark, folder)

    def publish_chunk(chunk_days: list[date], name: str) -> None:
        """Publish sorted files one at a time: streams read by modification time, and a batch may end at any file."""
        fs = FileSystem(spark, folder)
        with fs.working_folder(f"{folder}/{name}.replay") as staging_dir:
            tables[name].where(F.col("load_day").isin(chunk_days)).orderBy(
                "load_day"
            ).write.parquet(f"{staging_dir}/rows")
            for file_name in sorted(fs.names_in(f"{staging_dir}/rows"), key=len):
                if file_name.endswith(".parquet"):
                    fs.touch(f"{staging_dir}/rows/{file_name}")
                    fs.move(
                        f"{staging_dir}/rows/{file_name}",
                        f"{folder}/{name}/{file_name}",
                    )

    for start, end in pairwise(
        len(load_days) * step // steps for step in range(steps + 1)
    ):
        map_concurrently(spark, partial(publish_chunk, load_days[start:end]), tables)
        yield streams


def is_on_time() -> Column:
    """Match rows loaded one to seven days after their event date. Null and out-of-range dates evaluate to false."""
    return F.coalesce(
        F.datediff("load_day", "day").between(1, MAX_LAG_DAYS), F.lit(False)
    )


def earliest_open_day(latest_load_day: date) -> date:
    """Return the earliest day that can still receive on-time rows, as the latest load may be incomplete."""
    return latest_load_day - timedelta(days=MAX_LAG_DAYS)


def filter_on_time_with_watermark(streams: Events) -> Events:
    """Keep on-time rows and add an ``event_time`` watermark that passes a day once no more can arrive for it.

    Filtering comes first: a single row dated 2037 would otherwise advance the watermark past every open day.
    Each source has its own watermark, and Spark uses the minimum.
    """

    def apply_watermark(stream: DataFrame) -> DataFrame:
        on_time_df = stream.where(is_on_time()).withColumn(
            EVENT_TIME, to_utc_midnight("day")
        )
        return on_time_df.withWatermark(EVENT_TIME, f"{MAX_LAG_DAYS} days")

    return streams.map(apply_watermark)
