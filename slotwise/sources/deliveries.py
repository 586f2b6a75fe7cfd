"""Read delivered files from a landing folder or from archive tables."""

import re
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.operators.joins import join_lookup
from slotwise.operators.literals import create_empty_df
from slotwise.schemas import FILE_LINES_SCHEMA
from slotwise.sources.manifest import Manifest
from slotwise.storage.files import FileSystem
from slotwise.storage.scratch import stash

FILE_KEYS = ["environment", "file_path"]
# Maximum files per load. Remaining files are deferred to the next load in the same run.
FILES_PER_LOAD = 10_000


class Deliveries(Protocol):
    """Exposes file metadata and lines as separate DataFrames, so no task has to process a whole file."""

    def listing(self) -> DataFrame:
        """Return one row per delivery.

        Columns: ``file_id``, ``environment``, ``source_name``, ``file_path``, ``delivered_at``.
        """

    def lines(self, files: DataFrame) -> DataFrame:
        """Return ``file_id``, ``line_no`` and ``line_text`` for ``files``, a subset of the listing."""


def filter_by_manifest(
    listing: DataFrame, manifest: Manifest, environment: str | None = None
) -> DataFrame:
    """Filter the listing to the manifest's sources and, optionally, to one environment."""
    files = listing.where(
        F.col("source_name").isin([source.name for source in manifest])
    )
    return (
        files
        if environment is None
        else files.where(F.col("environment") == environment)
    )


def get_latest_deliveries(files: DataFrame) -> DataFrame:
    """Return the latest delivery for each environment and file path."""
    return (
        files.groupBy(*FILE_KEYS)
        .agg(F.max_by(F.struct("*"), _arrival_sort_key()).alias("file"))
        .select("file.*")
    )


def get_first_deliveries(files: DataFrame) -> DataFrame:
    """Return the earliest delivery for each environment and file path."""
    return (
        files.groupBy(*FILE_KEYS)
        .agg(F.min_by(F.struct("*"), _arrival_sort_key()).alias("file"))
        .select("file.*")
    )


def _arrival_sort_key() -> Column:
    return F.struct("delivered_at", "file_id")


def _repartition_if_few_files(lines: DataFrame, source_df: DataFrame) -> DataFrame:
    """Repartition ``lines`` if ``source_df`` has fewer input files than the default parallelism.

    Text compresses well and is slow to parse, so one small row group can take minutes to process.
    With enough input files, parsing runs in the scan tasks without a shuffle.
    """
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    return (
        lines.repartition(parallelism, "file_id", "line_no")
        if len(source_df.inputFiles()) < parallelism
        else lines
    )


@dataclass(frozen=True)
class DeliveryArchive:
    """Deliveries archived in two tables, which can hold multiple versions of the same file path."""

    files: DataFrame
    text: DataFrame

    def listing(self) -> DataFrame:
        return self.files

    def lines(self, files: DataFrame) -> DataFrame:
        """Select lines with a pushdown filter for up to ``FILES_PER_LOAD`` files, or with a join for more."""
        file_ids = [
            row.file_id for row in files.select("file_id").take(FILES_PER_LOAD + 1)
        ]
        if len(file_ids) <= FILES_PER_LOAD:
            selected_lines = self.text.where(F.col("file_id").isin(file_ids))
        else:
            selected_lines = join_lookup(
                self.text, files.select("file_id"), ["file_id"], spread_by="line_no"
            )
        return _repartition_if_few_files(selected_lines, self.text)


@dataclass(frozen=True)
class LandingFolder:
    """One environment's files, listed recursively under ``folder`` and matched to sources by file pattern."""

    spark: SparkSession
    folder: str
    environment: str
    manifest: Manifest

    def listing(self) -> DataFrame:
        """List files through the file system API, because Spark's readers skip files truncated to zero bytes."""
        fs = FileSystem(self.spark, self.folder)
        if not fs.exists(self.folder):
            raise FileNotFoundError(f"there is no folder {self.folder}")
        fields = {
            "file_path": pa.string(),
            "file_name": pa.string(),
            "file_modification_time": pa.int64(),
        }
        file_metadata = pa.Table.from_struct_array(
            pa.array(fs.files_under(self.folder), pa.struct(fields))
        )
        modified_at = F.timestamp_millis("file_modification_time")
        return self._described(
            self.spark.createDataFrame(file_metadata).withColumn(
                "file_modification_time", modified_at
            )
        )

    def arrivals(self, files_per_batch: int = FILES_PER_LOAD) -> DataFrame:
        """Return the listing as a metadata-only stream. Each micro-batch reads the file contents it needs."""
        schema = "path string, modificationTime timestamp, length long, content binary"
        options = {
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": files_per_batch,
            "maxFileAge": "36500d",
        }
        file_stream = self.spark.readStream.load(
            self.folder, "binaryFile", schema, **options
        )
        fields = ("file_path", "file_name", "file_modification_time")
        return self._described(
            file_stream.select(*(f"_metadata.{name}" for name in fields))
        )

    def lines(self, files: DataFrame) -> DataFrame:
        """Read the files in parallel splits and assign 1-based line numbers.

        A line number is the position within a split plus the line count of the file's preceding splits,
        which avoids sorting the file. The input is read once and materialized in scratch storage: a second
        read could see an overwritten file, or get different splits if executors were added or removed.
        """
        paths = [
            _escape_glob(unquote(row.file_path))
            for row in files.select("file_path").toLocalIterator()
        ]
        if not paths:
            return create_empty_df(self.spark, FILE_LINES_SCHEMA)
        raw_lines = stash(
            self.spark.read.text(paths, recursiveFileLookup=True).select(
                F.xxhash64("_metadata.file_path").alias("file_id"),
                F.col("_metadata.file_block_start").alias("split"),
                F.monotonically_increasing_id().alias("serial"),
                F.col("value").alias("line_text"),
            )
        )
        split_stats = raw_lines.groupBy("file_id", "split").agg(
            F.count("*").alias("n_lines"), F.max("serial").alias("last")
        )
        cumulative_lines = F.sum("n_lines").over(
            Window.partitionBy("file_id").orderBy("split")
        )
        offsets = stash(
            split_stats.select(
                "file_id", "split", (cumulative_lines - F.col("last")).alias("shift")
            )
        )
        lines_with_offsets = join_lookup(
            raw_lines, offsets, ["file_id", "split"], spread_by="serial"
        )
        numbered_lines = lines_with_offsets.select(
            "file_id", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
        )
        return _repartition_if_few_files(numbered_lines, raw_lines)

    def _described(self, file_metadata: DataFrame) -> DataFrame:
        file_name = F.col("file_name")
        source_matches = [
            F.when(file_name.like(_glob_to_like(source.file_pattern)), source.name)
            for source in self.manifest
        ]
        return file_metadata.select(
            F.xxhash64("file_path").alias("file_id"),
            F.lit(self.environment).alias("environment"),
            F.coalesce(*source_matches).alias("source_name"),
            "file_path",
            F.col("file_modification_time").cast("timestamp_ntz").alias("delivered_at"),
        ).where(F.col("source_name").isNotNull())


def _glob_to_like(pattern: str) -> str:
    """Convert a glob with ``*`` and ``?`` wildcards to a SQL ``LIKE`` pattern."""
    return re.sub(r"([%_\\])", r"\\\1", pattern).replace("*", "%").replace("?", "_")


def _escape_glob(path: str) -> str:
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)
