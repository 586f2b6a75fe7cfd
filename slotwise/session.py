"""Spark session creation, tuning and concurrent job submission."""

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import lru_cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# An event takes about 3 bytes in Parquet, 25 in a shuffle and up to 200 in an aggregation. Spark's default
# 128 MB split therefore holds 40 million rows, which take gigabytes of task memory to aggregate.
MAX_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.files.openCostInBytes": 1 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 24 << 20,
}
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
STORED_BYTES_PER_PARTITION = 4 << 20
MOST_PARTITIONS = 32_768

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs reuse plans across many days and batches, and need more than the default 100 codegen cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Even a small load writes files for many days, so avoid coalescing the write into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library. Master, memory and shuffle partitions come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for stages that AQE cannot size: the shuffle partition count, and at least one per core.

    Spark's default partition count targets clusters, so local mode uses the core count unless one is configured.
    """
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS, None) is None
    ):
        return sc.defaultParallelism
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS)), sc.defaultParallelism)


def create_isolated_session(
    spark: SparkSession, defaults: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with isolated settings and temp views. Settings copied from ``spark`` override ``defaults``."""
    session = spark.newSession()
    for key, value in {**(defaults or {}), **spark.conf.getAll}.items():
        if session.conf.get(key, None) != value and (
            session.conf.isModifiable(key) or not key.startswith("spark.")
        ):
            session.conf.set(key, value)
    return session


def get_session_for_size(spark: SparkSession, stored_bytes: int) -> SparkSession:
    """Return a session based on ``spark`` that bounds task size for ``stored_bytes`` of narrow Parquet rows.

    Scans use small splits, down to one row group. The initial shuffle partition count scales with the input,
    and AQE coalesces small partitions. Existing settings that produce smaller tasks are preserved.
    Jobs share the session to reuse compiled code, so do not change its settings or register views on it.
    """
    overrides = {
        key: limit
        for key, limit in MAX_TASK_BYTES.items()
        if _parse_byte_size(spark.conf.get(key)) > limit
    }
    n_partitions = min(stored_bytes // STORED_BYTES_PER_PARTITION, MOST_PARTITIONS)
    if n_partitions > int(
        spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get(SHUFFLE_PARTITIONS)
    ):
        overrides[INITIAL_PARTITIONS] = n_partitions
    if not overrides:
        return spark
    return _get_session_with_overrides(
        spark, frozenset(spark.conf.getAll.items()), frozenset(overrides.items())
    )


@lru_cache(maxsize=16)
def _get_session_with_overrides(
    spark: SparkSession,
    _parent_settings: frozenset,
    overrides: frozenset[tuple[str, int]],
) -> SparkSession:
    """Return a cached session with ``overrides``. ``_parent_settings`` is in the cache key to prevent stale reuse."""
    session = create_isolated_session(spark)
    for key, value in overrides:
        session.conf.set(key, str(value))
    return session


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item in a thread pool and return the results in input order.

    Waits for every job to succeed or fail before raising the first exception.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
