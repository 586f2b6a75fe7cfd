"""Append daily loads to a raw table and compact the resulting small files."""

import math
from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from slotwise.operators.unions import union_all
from slotwise.storage.scratch import stash
from slotwise.storage.table import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024
ROWS_PER_LOAD_TASK = 5_000_000


def append_loads(table: Table, df: DataFrame) -> None:
    """Append complete daily loads in one job, with separate files per load. Idempotent for the same set of loads."""
    row_counts = dict(df.groupBy("load_day").count().collect())
    partition_counts = {
        load_day: math.ceil(n_rows / ROWS_PER_LOAD_TASK)
        for load_day, n_rows in row_counts.items()
    }
    change_id = f"loads-{min(row_counts, default=None)}-{max(row_counts, default=None)}-{sum(row_counts.values())}"
    table.append_once(
        change_id,
        _repartition_round_robin(df, "load_day", partition_counts),
        arranged=True,
    )


def get_daily_file_stats(table: Table) -> DataFrame:
    """Return ``n_files`` and ``n_bytes`` per day, using only the file listing."""
    return (
        _files(table)
        .groupBy("day")
        .agg(F.count("*").alias("n_files"), F.sum("length").alias("n_bytes"))
    )


def compact_days(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact small files to about ``target_bytes`` in each day partition that has several, leaving other files as is.

    A file is small if it is under half the target size, or if its whole partition is under the target. Returns
    ``n_files_before`` and ``n_files_after`` for every day. New files are fully written before old ones are
    deleted, so an interruption neither loses nor duplicates data: the next run completes the swap.
    """
    table.recover()
    stats_before_df = stash(get_daily_file_stats(table))
    # Compaction improves compression, so the output files can still be small and need another pass.
    while partitions_to_compact := _find_small_files(table, target_bytes):
        files = [
            file for partition in partitions_to_compact for file in partition.files
        ]
        target_file_counts = {
            partition.day: max(round(partition.n_bytes / target_bytes), 1)
            for partition in partitions_to_compact
        }
        table.replace_files(
            files,
            _repartition_round_robin(
                table.read_files(files), table.partition_by, target_file_counts
            ),
            arranged=True,
        )
    file_stats = {
        "n_files_before": stats_before_df,
        "n_files_after": get_daily_file_stats(table),
    }
    counts_df = union_all(
        stats_df.select("day", F.col("n_files").alias(name))
        for name, stats_df in file_stats.items()
    )
    return counts_df.groupBy("day").agg(
        *(F.max(name).alias(name) for name in file_stats)
    )


def _files(table: Table) -> DataFrame:
    files_df = table.spark.read.load(
        table.path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    day = F.regexp_extract("path", r"=([^/=]*)/[^/]*$", 1).try_cast("date")
    return files_df.select(
        day.alias("day"), F.substring_index("path", "/", -2).alias("file"), "length"
    )


def _find_small_files(table: Table, target_bytes: int) -> list[Row]:
    """Return one row per ``day`` with multiple small files, listing those ``files`` and their total ``n_bytes``."""
    return (
        _files(table)
        .withColumn("day_bytes", F.sum("length").over(Window.partitionBy("day")))
        .where(
            (2 * F.col("length") < target_bytes) | (F.col("day_bytes") < target_bytes)
        )
        .groupBy("day")
        .agg(
            F.sort_array(F.collect_list("file")).alias("files"),
            F.sum("length").alias("n_bytes"),
        )
        .where(F.size("files") > 1)
        .collect()
    )


def _repartition_round_robin(
    df: DataFrame, date_column: str, partition_counts: Mapping[date | None, int]
) -> DataFrame:
    """Distribute each date's rows round-robin across its own Spark partitions, as allocated by ``partition_counts``.

    Assigning by scan position instead of content also splits a date whose rows are all duplicates.
    ``df`` must be read directly from files so that the assignment is deterministic on task retry.
    """
    if not partition_counts:
        return df
    partition_offsets = [0, *accumulate(partition_counts.values())]
    date_index = F.array_position(
        F.lit(list(partition_counts)).cast("array<date>"), F.col(date_column)
    )
    lookup_index = F.coalesce(
        date_index, F.lit([*partition_counts, None].index(None) + 1)
    ).cast("int")
    row_index = F.monotonically_increasing_id() + F.spark_partition_id()
    partition_id = F.element_at(
        F.lit(partition_offsets), lookup_index
    ) + row_index % F.element_at(F.lit(list(partition_counts.values())), lookup_index)
    return (
        df.withColumn("_task", partition_id.cast("int"))
        .repartitionById(partition_offsets[-1], "_task")
        .drop("_task")
    )
