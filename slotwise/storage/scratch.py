"""Materialize intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from slotwise.storage.files import FileSystem

_JOB_FOLDER: ContextVar[str | None] = ContextVar("job folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    if job_dir := _JOB_FOLDER.get():
        return job_dir
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="slotwise-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/slotwise-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect this job's intermediate results to a temporary directory that is deleted on success.

    Wrap the entire job, including its final write. Jobs in other threads keep their own scratch directories.
    """
    root = get_scratch_root(spark)
    with FileSystem(spark, root).working_folder(root) as job_dir:
        token = _JOB_FOLDER.set(job_dir)
        try:
            yield
        finally:
            _JOB_FOLDER.reset(token)


def _write_and_read(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stash(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in scratch storage and read them back with truncated lineage and a known size.

    Lazy DataFrames may still depend on the files, so they are only cleaned up under :func:`temporary_scratch`.
    """
    return _write_and_read(
        rows, new_scratch_path(rows.sparkSession, "stash"), rows.sparkSession
    )


@contextmanager
def stashed(
    rows: DataFrame, reader_session: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize ``rows`` like :func:`stash`, and delete the files when the block exits successfully."""
    root = get_scratch_root(rows.sparkSession)
    with FileSystem(rows.sparkSession, root).working_folder(root) as temp_dir:
        yield _write_and_read(
            rows, f"{temp_dir}/rows", reader_session or rows.sparkSession
        )
