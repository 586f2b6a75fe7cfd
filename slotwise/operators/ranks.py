"""Exact ranks without sorting a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.storage.scratch import stash

# Buckets per natural log unit: each spans about 0.4% of its values' magnitude.
BUCKETS_PER_LOG_UNIT = 256
# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
ROW_BITS = 33


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add ``index_col``, a consecutive zero-based row index ordered by ``order_by``.

    Range partitions are sorted and numbered in parallel, then offset by the sizes of the preceding partitions.
    """
    sorted_df = stash(
        df.orderBy(*order_by).withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(index_col, ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    return sorted_df.withColumn(
        index_col,
        F.lit(list(offsets))[partition_id] + F.col(index_col) % (1 << ROW_BITS),
    )


def with_cumulative_weight(
    histogram_df: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add ``weight_below``, the group's cumulative weight at smaller values, and ``weight_total``, its total weight.

    ``histogram_df`` must have one row per group and numeric value, with no nulls. It is read twice, so
    materialise it with ``stash`` if it is expensive to compute. Values are split into logarithmic buckets;
    each bucket's running sum is computed in its own window and offset by the preceding buckets.
    A decimal column produces fewer than 50,000 buckets.
    """
    numeric_value = F.col(value_col).cast("double")
    bucketed_df = histogram_df.withColumn(
        "_range",
        F.floor(
            F.signum(numeric_value)
            * F.log1p(F.abs(numeric_value))
            * BUCKETS_PER_LOG_UNIT
        ),
    )
    group_window = Window.partitionBy(*(group_cols or [F.lit(0)]))
    offsets_df = (
        bucketed_df.groupBy(*group_cols, "_range")
        .agg(F.sum(weight_col).alias("_weight"))
        .select(
            *group_cols,
            "_range",
            (
                F.sum("_weight").over(group_window.orderBy("_range")) - F.col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("weight_total"),
        )
    )
    bucket_window = Window.partitionBy(*group_cols, "_range").orderBy(value_col)
    return (
        bucketed_df.join(offsets_df, [*group_cols, "_range"])
        .withColumn(
            "weight_below",
            F.col("_offset")
            + F.sum(weight_col).over(bucket_window)
            - F.col(weight_col),
        )
        .drop("_range", "_offset")
    )
