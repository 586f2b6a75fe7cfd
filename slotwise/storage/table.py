"""A plain Parquet table, optionally partitioned by one column, with retry-safe writes.

Spark's dynamic partition overwrite is enough when a job can recompute its output from its inputs. It is
not safe for full overwrites, appends, or writes derived from existing rows, where a mid-write failure would
lose or duplicate data. These changes are written once to a staging directory and then moved into the table.
Until the move completes, :meth:`Table.read` reads them from staging, and the next writer finishes the move.

Replaced files are never deleted. They are moved to ``<table>.retired`` for the storage retention policy to
clean up. A table supports one writer at a time, and any Parquet reader can read it between changes.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotwise.operators.joins import split_by_bloom_filter, anti_join
from slotwise.operators.literals import create_empty_df
from slotwise.session import get_session_for_size
from slotwise.storage.files import DRAFT_SUFFIX, FileSystem

Partition = date | int | None

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNPARTITIONED = ""
# A merge compacts files this many times smaller than the largest; otherwise each merge would add a small file.
SMALL_FILE_RATIO = 16


def get_partition_values(df: DataFrame, column: str) -> list[Partition]:
    """Collect the distinct values of a partition column: one per directory, regardless of row count."""
    return [row[0] for row in df.select(column).distinct().collect()]


def in_partitions(column: str, partitions: Sequence[Partition]) -> Column:
    """Return a null-safe predicate matching the rows in ``partitions``, which may include the null partition."""
    non_null_values = [partition for partition in partitions if partition is not None]
    return F.when(F.col(column).isNull(), None in partitions).otherwise(
        F.col(column).isin(non_null_values)
    )


class Table:
    """A Parquet table at ``path``. Its schema and ``partition_by`` column are persisted as metadata.

    Files are identified by their path relative to the table. A change with an ID is applied only once.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self._files = FileSystem(spark, path)
        self._staging = f"{path}.staging"
        self.partition_by = partition_by or (
            self._layout()["partition_by"] if self.exists() else None
        )

    def exists(self) -> bool:
        return self._files.exists(f"{self._root()}/_layout.json")

    def stored_bytes(self) -> int:
        return self._files.size_of(self._root())

    def sized(self) -> Table:
        """Return this table in a session tuned to its current size, so that tasks stay small."""
        return Table(
            get_session_for_size(self.spark, self.stored_bytes()),
            self.path,
            self.partition_by,
        )

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table in its original column order. Passing ``partitions`` avoids listing the others."""
        root = self._root()
        staging_dir = self._pending()
        schema = self._schema()
        if staging_dir is None or root != self.path:
            return self._read(
                root,
                schema,
                (
                    [_UNPARTITIONED]
                    if partitions is None
                    else self._folders(root, partitions)
                ),
            )
        partitions = None if partitions is None else list(partitions)
        retained_files = set(self.files(partitions)) - set(
            self._plan(staging_dir)["retire"]
        )
        staged_df = self._read(
            f"{staging_dir}/rows",
            schema,
            self._data_files(f"{staging_dir}/rows", partitions),
        )
        return self._read(root, schema, sorted(retained_files)).union(staged_df)

    def files(self, partitions: Iterable[Partition] | None = None) -> list[str]:
        return self._data_files(self.path, partitions)

    def read_files(self, files: Sequence[str]) -> DataFrame:
        return self._read(self.path, self._schema(), files)

    def read_with_files(
        self, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read the table with each row's source ``file``. For writers only, as it runs recovery first."""
        self.recover()
        relative_path = F.substring_index(
            F.input_file_name(), "/", -2 if self.partition_by else -1
        )
        return self.read(partitions).withColumn("file", F.url_decode(relative_path))

    def partition_dates(self) -> list[date]:
        """Return the dates that have a partition, including empty partitions."""
        values = [name.partition("=")[2] for name in self._folders(self._root())]
        return [
            date.fromisoformat(value) for value in values if value != NULL_PARTITION
        ]

    def applied(self) -> list[str]:
        """Return the IDs of the changes applied since the last full overwrite."""
        return [
            name
            for name in self._files.names_in(f"{self._root()}/_applied")
            if not name.endswith(DRAFT_SUFFIX)
        ]

    def has_applied(self, change: str) -> bool:
        return self._files.exists(f"{self._root()}/_applied/{change}")

    def mark_applied(self, change: str) -> None:
        """Record ``change`` as applied. The marker lasts until the next full overwrite."""
        if not self.has_applied(change):
            self._files.create_text(f"{self.path}/_applied/{change}")

    def create(self, schema: StructType) -> None:
        """Create an empty table if none exists; otherwise validate that the schema and partitioning match."""
        if not self.exists():
            self._record_layout(self.path, schema)
            return
        existing_layout = (
            self._schema().simpleString(),
            self._layout()["partition_by"],
        )
        expected_layout = (schema.simpleString(), self.partition_by)
        if existing_layout != expected_layout:
            raise ValueError(
                f"{self.path} is laid out as {existing_layout}, not as {expected_layout}"
            )

    def replace(
        self,
        df: DataFrame,
        approve: Callable[[DataFrame], bool] | None = None,
        *,
        change: str | None = None,
    ) -> bool:
        """Overwrite the table with ``df`` under the ID ``change``, and return whether the write was committed.

        ``approve`` validates the staged data before it is visible to readers, and can reject it by returning False.
        """
        self.recover()
        with self._files.working_folder(self._staging) as staging_dir:
            staged_path = f"{staging_dir}/rows"
            self._write(self._gathered(df), staged_path)
            if approve:
                staged_table = Table(self.spark, staged_path, self.partition_by).sized()
                if not approve(
                    staged_table._read(staged_path, df.schema, [_UNPARTITIONED])
                ):
                    return False
            self._record_layout(staged_path, df.schema)
            self._commit(staging_dir, [_UNPARTITIONED], change)
        return True

    def replace_partitions(
        self, df: DataFrame, also: Iterable[Partition] = (), *, arranged: bool = False
    ) -> None:
        """Overwrite the partitions present in ``df``, plus those in ``also`` even if ``df`` has no rows for them.

        If ``arranged`` is true, ``df`` is not rebalanced, so the caller controls the output file layout.
        """
        self.recover()
        self.create(df.schema)
        old_files = {partition: self.files([partition]) for partition in also}
        self._write(
            df if arranged else self._gathered(df),
            self.path,
            keep_other_partitions=True,
        )
        # Every job generates new file names, so a partition whose files are unchanged received no rows.
        self._write_empty(
            partition
            for partition, files in old_files.items()
            if files == self.files([partition])
        )
        self._keep_readable()

    def replace_files(
        self,
        files: Sequence[str],
        df: DataFrame,
        *,
        change: str | None = None,
        arranged: bool = False,
    ) -> bool:
        """Replace ``files`` with ``df`` unless ``change`` was already applied. Return whether it was written."""
        self.recover()
        self.create(df.schema)
        if change and self.has_applied(change):
            return False
        with self._files.working_folder(self._staging) as staging_dir:
            self._write(df if arranged else self._gathered(df), f"{staging_dir}/rows")
            self._commit(staging_dir, files, change)
        return True

    def append_once(
        self, change: str, df: DataFrame, *, arranged: bool = False
    ) -> bool:
        """Append ``df`` unless ``change`` was already applied. Return whether it was written."""
        return self.replace_files([], df, change=change, arranged=arranged)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Sequence[Partition] | None = None,
        *,
        change: str | None = None,
        arranged: bool = False,
    ) -> bool:
        """Rewrite ``partitions``, or the whole table, with ``transform``. Idempotent if ``change`` is given."""
        self.recover()
        existing_df = self.read(partitions)
        transformed_df = transform(existing_df).to(existing_df.schema)
        return self.replace_files(
            self.files(partitions), transformed_df, change=change, arranged=arranged
        )

    def merge(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        *,
        change: str | None = None,
    ) -> bool:
        """Merge ``updates``, which is evaluated several times, into the partitions it affects, if any.

        ``combine`` takes the existing rows that share a key with ``updates``, and ``updates`` itself, and returns
        the merged rows. It also receives some unmatched existing rows, which it must return unchanged.
        All other rows are copied directly to new files, so a few late rows do not shuffle their whole partition.
        """
        self.recover()
        partitions = {
            self._folder(partition): partition
            for partition in get_partition_values(updates, self.partition_by)
        }
        if not partitions:
            return False
        file_sizes = {
            file: self._files.size_of(f"{self.path}/{file}")
            for file in self.files(partitions.values())
        }
        size_threshold = max(file_sizes.values(), default=0) / SMALL_FILE_RATIO
        large_files = {
            file for file, size in file_sizes.items() if size >= size_threshold
        }
        large_file_partitions = list(
            {partitions[file.partition("/")[0]] for file in large_files}
        )
        large_file_updates = updates.where(
            in_partitions(self.partition_by, large_file_partitions)
        )
        candidate_df, unmatched_df = split_by_bloom_filter(
            self.read_files(sorted(large_files)), large_file_updates, keys
        )
        merged_df = combine(
            candidate_df.union(
                self.read_files(sorted(file_sizes.keys() - large_files))
            ),
            updates,
        ).to(unmatched_df.schema)
        return self.replace_files(
            list(file_sizes),
            unmatched_df.union(self._gathered(merged_df)),
            change=change,
            arranged=True,
        )

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates`` on ``keys``, rewriting only the affected partitions."""
        self.create(updates.schema)
        affected_partitions = get_partition_values(updates, self.partition_by)
        if affected_partitions:
            self.rewrite(
                lambda df: anti_join(df, updates, keys).unionByName(updates),
                affected_partitions,
            )

    def recover(self) -> None:
        """Finish publishing any commit left pending by an earlier run."""
        if staging_dir := self._pending():
            self._publish(staging_dir)

    def _commit(
        self, staging_dir: str, replaced_files: Sequence[str], change: str | None
    ) -> None:
        """Write the commit plan and publish it. The change is committed as soon as the plan file exists."""
        self._files.create_text(
            f"{staging_dir}/pending.json",
            json.dumps({"retire": list(replaced_files), "change": change}),
        )
        self._publish(staging_dir)

    def _publish(self, staging_dir: str) -> None:
        """Move replaced files out and staged files in. Each step is idempotent, so it is safe to retry after a crash."""
        plan = self._plan(staging_dir)
        staged_path = f"{staging_dir}/rows"
        retired_path = f"{self.path}.retired/{staging_dir.rpartition('/')[2]}"
        if plan["retire"] != [_UNPARTITIONED]:
            for file in plan["retire"]:
                self._files.move_if_present(
                    f"{self.path}/{file}", f"{retired_path}/{file}"
                )
            existing_folders = set(self._folders(self.path))
            for folder in set(self._folders(staged_path)) - existing_folders:
                self._files.move(f"{staged_path}/{folder}", f"{self.path}/{folder}")
            for file in self._data_files(staged_path):
                self._files.move_if_present(
                    f"{staged_path}/{file}", f"{self.path}/{file}"
                )
        elif self._files.exists(staged_path):
            self._files.move_if_present(self.path, retired_path)
            self._files.move(staged_path, self.path)
        self._keep_readable()
        if plan["change"]:
            self.mark_applied(plan["change"])
        self._files.move(f"{staging_dir}/pending.json", f"{staging_dir}/published.json")

    def _pending(self) -> str | None:
        staging_dirs = (
            f"{self._staging}/{name}" for name in self._files.names_in(self._staging)
        )
        return next(
            (
                path
                for path in staging_dirs
                if self._files.exists(f"{path}/pending.json")
            ),
            None,
        )

    def _plan(self, staging_dir: str) -> dict:
        return json.loads(self._files.read_text(f"{staging_dir}/pending.json"))

    def _root(self) -> str:
        """Return the table path, or the staged path of a full overwrite that is committed but not yet moved."""
        staging_dir = self._pending()
        return (
            f"{staging_dir}/rows"
            if staging_dir and self._files.exists(f"{staging_dir}/rows/_layout.json")
            else self.path
        )

    def _keep_readable(self) -> None:
        """Write an empty partition if there is none, since readers need a file to infer the schema from."""
        if not self._folders(self.path):
            self._write_empty([None])

    def _write_empty(self, partitions: Iterable[Partition]) -> None:
        """Truncate partitions that received no rows; a dynamic partition overwrite would leave their old data."""
        for partition in partitions:
            empty_df = create_empty_df(self.spark, self._schema()).drop(
                self.partition_by
            )
            empty_df.write.mode("overwrite").parquet(
                f"{self.path}/{self._folder(partition)}"
            )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column; AQE splits large partitions and coalesces small ones."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def _write(
        self, df: DataFrame, root: str, *, keep_other_partitions: bool = False
    ) -> None:
        writer = df.write.option(
            "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static"
        )
        writer.parquet(root, mode="overwrite", partitionBy=self.partition_by)

    def _read(self, root: str, schema: StructType, paths: Sequence[str]) -> DataFrame:
        schema = schema.toNullable()
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", root)
        return reader.parquet(*(f"{root}/{path}" for path in paths)).select(
            *map(_quote_identifier, schema.names)
        )

    def _folder(self, partition: Partition) -> str:
        return (
            f"{self.partition_by}={NULL_PARTITION if partition is None else partition}"
        )

    def _folders(
        self, root: str, partitions: Iterable[Partition] | None = None
    ) -> list[str]:
        if not self.partition_by:
            return [_UNPARTITIONED]
        existing = [
            name
            for name in self._files.names_in(root)
            if name.startswith(f"{self.partition_by}=")
        ]
        return (
            existing
            if partitions is None
            else sorted(set(map(self._folder, partitions)).intersection(existing))
        )

    def _data_files(
        self, root: str, partitions: Iterable[Partition] | None = None
    ) -> list[str]:
        return [
            f"{folder}/{name}".lstrip("/")
            for folder in self._folders(root, partitions)
            for name in self._files.names_in(f"{root}/{folder}")
            if name.endswith(".parquet")
        ]

    def _record_layout(self, root: str, schema: StructType) -> None:
        layout = {"schema": schema.jsonValue(), "partition_by": self.partition_by}
        self._files.create_text(f"{root}/_layout.json", json.dumps(layout))

    def _layout(self) -> dict:
        path = f"{self._root()}/_layout.json"
        if not self._files.exists(path):
            raise FileNotFoundError(f"there is no table at {self.path}")
        return json.loads(self._files.read_text(path))

    def _schema(self) -> StructType:
        return StructType.fromJson(self._layout()["schema"])


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
