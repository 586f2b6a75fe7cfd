"""Pairwise item statistics that avoid materialising every pair in every group."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.session import get_parallelism

# Items per tile. Each tile produces a dense matrix of about 20 MB per Arrow batch.
TILE_ITEMS = 512
TASKS_PER_TILE_PAIR = 256
# Rows per tile when generating all row pairs, which gives about 1,000 pairs per join key.
TILE_ROWS = 32


def count_cooccurrences(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    left_condition: Column,
    right_condition: Column,
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """For each item pair, count the groups where the first meets ``left_condition`` and the second ``right_condition``.

    ``df`` has one row per group and string item, and is read twice. The ``n_groups`` counts are the product
    of two group-by-item incidence matrices. Each task multiplies its own groups and emits only the totals,
    so a group of k items needs k rows rather than k squared. Large catalogues are split into tiles to bound
    the size of the matrices and per-group item lists. Pairs that never co-occur are omitted.
    """
    n_tiles = max(
        1, math.ceil(df.agg(F.approx_count_distinct(item_col)).first()[0] / tile_items)
    )
    item_lists_df = df.groupBy(
        *group_cols, F.pmod(F.xxhash64(item_col), F.lit(n_tiles)).alias("tile")
    ).agg(
        F.collect_list(F.when(left_condition, F.col(item_col))).alias("lefts"),
        F.collect_list(F.when(right_condition, F.col(item_col))).alias("rights"),
    )
    has_left_items = F.size("lefts") > 0
    has_right_items = F.size("rights") > 0
    if n_tiles > 1:
        left_df = item_lists_df.where(has_left_items).select(
            *group_cols, F.col("tile").alias("left_tile"), "lefts"
        )
        right_df = item_lists_df.where(has_right_items).select(
            *group_cols, F.col("tile").alias("right_tile"), "rights"
        )
        item_lists_df = (
            left_df.join(right_df, list(group_cols))
            .withColumn("tile", F.col("left_tile") * n_tiles + F.col("right_tile"))
            .repartition(
                "tile", F.pmod(F.xxhash64(*group_cols), F.lit(TASKS_PER_TILE_PAIR))
            )
            .sortWithinPartitions("tile")
        )
    batch_counts_df = _count_batch_cooccurrences(
        item_lists_df.where(has_left_items & has_right_items).select(
            "tile", "lefts", "rights"
        )
    )
    return batch_counts_df.groupBy("left", "right").agg(F.sum("n").alias("n_groups"))


def _count_batch_cooccurrences(item_lists_df: DataFrame) -> DataFrame:
    """Count the rows (``n``) with ``left`` in ``lefts`` and ``right`` in ``rights``, per Arrow batch and tile.

    The UDF is nested so that it is serialised with the job and executors need not import this package.
    """

    def build_incidence_matrix(item_lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
        items = item_lists.flatten().dictionary_encode()
        matrix = np.zeros((len(item_lists), len(items.dictionary)), np.float32)
        matrix[
            item_lists.value_parent_indices().to_numpy(), items.indices.to_numpy()
        ] = 1
        return items.dictionary, matrix

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_ids = batch["tile"].to_numpy()
            for row_indices in np.split(
                np.arange(len(tile_ids)), np.flatnonzero(np.diff(tile_ids)) + 1
            ):
                left_items, left_matrix = build_incidence_matrix(
                    batch["lefts"].take(row_indices)
                )
                right_items, right_matrix = build_incidence_matrix(
                    batch["rights"].take(row_indices)
                )
                counts = (left_matrix.T @ right_matrix).astype(np.int64)
                rows, columns = counts.nonzero()
                output_arrays = [
                    left_items.take(rows),
                    right_items.take(columns),
                    counts[rows, columns],
                ]
                yield pa.record_batch(output_arrays, names=["left", "right", "n"])

    return item_lists_df.mapInArrow(count_pairs, "left string, right string, n long")


def generate_row_pairs(
    df: DataFrame, key_col: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return every pair of rows as structs ``a`` and ``b``, where ``a`` sorts first by the unique ``key_col``.

    Intended for reports whose output is an offer-by-offer matrix; ``df`` is read three times.
    Each tile pair is one equi-join key, so nothing is broadcast and no task holds more
    than two tiles at a time.
    """
    n_tiles = max(1, math.ceil(df.count() / tile_rows))
    tile_id = F.pmod(F.hash(key_col), F.lit(n_tiles))
    all_tile_ids = F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1)))
    left_df = df.select(
        F.struct(*df.columns).alias("a"),
        tile_id.alias("tile_a"),
        all_tile_ids.alias("tile_b"),
    )
    right_df = df.select(
        F.struct(*df.columns).alias("b"),
        all_tile_ids.alias("tile_a"),
        tile_id.alias("tile_b"),
    )
    join_keys = ["tile_a", "tile_b"]
    n_partitions = get_parallelism(df.sparkSession)
    pairs_df = left_df.repartition(n_partitions, *join_keys).join(
        right_df.repartition(n_partitions, *join_keys).hint("merge"), join_keys
    )
    return pairs_df.where(F.col("a")[key_col] < F.col("b")[key_col]).select("a", "b")
