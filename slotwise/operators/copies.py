"""Conversion between duplicate rows and distinct rows weighted by a count.

Events have no id and duplicates all count, so one distinct row may account for a third of a table.
Jobs operate on *weighted rows* and expand them back into duplicates only as the final step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.session import get_parallelism

COPY_COUNT_COLUMN = "n_copies"
MIN_COPIES_PER_CHUNK = 256


def get_row_weight(df: DataFrame) -> Column:
    """Return each row's weight: ``n_copies`` if the column exists, otherwise 1."""
    return (
        F.col(COPY_COUNT_COLUMN)
        if COPY_COUNT_COLUMN in df.columns
        else F.lit(1).cast("long")
    )


def weighted_sum(value: Column) -> Column:
    """Return an aggregate expression for the sum of ``value`` weighted by ``n_copies``, or 0 for empty input."""
    return F.coalesce(F.sum(F.col(COPY_COUNT_COLUMN) * value), F.lit(0))


def count_copies(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on ``columns`` (all by default), summing row weights into ``n_copies``. Nulls compare equal."""
    keys = columns or [name for name in df.columns if name != COPY_COUNT_COLUMN]
    return df.groupBy(*keys).agg(F.sum(get_row_weight(df)).alias(COPY_COUNT_COLUMN))


def repeat_rows(weighted_df: DataFrame) -> DataFrame:
    """Repeat each row ``n_copies`` times, distributing large counts across tasks.

    Small counts, the vast majority, are exploded without a shuffle. A large count n is split into
    about sqrt(n) chunks, which are repartitioned before exploding, so no task or array holds the
    entire group. Both branches read ``weighted_df``; Spark reuses the upstream shuffles.
    """
    columns = [name for name in weighted_df.columns if name != COPY_COUNT_COLUMN]
    copy_count = F.col(COPY_COUNT_COLUMN)
    chunk_size = F.greatest(F.ceil(F.sqrt(copy_count)), F.lit(MIN_COPIES_PER_CHUNK))
    chunks_df = (
        weighted_df.where(copy_count > MIN_COPIES_PER_CHUNK)
        .select(
            *columns,
            chunk_size.alias("_run"),
            F.explode(F.sequence(copy_count, F.lit(1), -chunk_size)).alias("_left")
        )
        .repartition(get_parallelism(weighted_df.sparkSession), *columns, "_left")
        .select(*columns, F.least("_run", "_left").alias(COPY_COUNT_COLUMN))
    )
    exploded_copies = F.explode(F.array_repeat(F.lit(True), copy_count.cast("int")))
    all_chunks_df = weighted_df.where(copy_count <= MIN_COPIES_PER_CHUNK).unionByName(
        chunks_df
    )
    return all_chunks_df.select(*columns, exploded_copies.alias("_copy")).drop("_copy")
