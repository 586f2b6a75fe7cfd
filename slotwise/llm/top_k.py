"""Exact maximum inner product search over quantised vectors, using a bit-sliced index.

Vectors and queries are both partitioned into blocks. Each (index block, query block) pair has its own
join key, so neither side is broadcast and a task holds two blocks at a time.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.arrays import lengths_to_segment_ids, concat_ranges
from slotwise.llm.bit_slices import BitSlicedIndex, pack_bitmap
from slotwise.session import get_parallelism

PAIRS_PER_TASK = 4
MIN_QUERIES_PER_BLOCK = 128


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    scale: float = 1024.0,
    rows_per_block: int = 16_384,
    queries_per_block: int = 4096,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top ``k`` vectors of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. Each component x is quantised to ``floor(scale * x)``,
    and the score is the exact inner product, with ties broken by the smaller id. A query never matches rows
    with its own id. Rows with a null id or vector, or a null or non-finite component, are ignored. Shorter
    vectors are zero-padded. Duplicate vectors get consecutive ranks, and queries are deduplicated. A component
    or returned score that overflows 64 bits raises an error instead of wrapping around.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors = _quantise_vectors(vectors, scale)
    queries = _quantise_vectors(queries, scale).distinct()
    # Use a fixed task count, because block size is a poor estimate of compute cost.
    n_tasks = get_parallelism(vectors.sparkSession)
    n_index_blocks = max(1, math.ceil(vectors.count() / rows_per_block))
    n_query_blocks = _choose_num_query_blocks(
        queries.count(), queries_per_block, n_index_blocks, n_tasks
    )

    def assign_block(n_blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "values"), F.lit(n_blocks)).alias("block")

    def explode_block_ids(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("partner")

    # Cap duplicates at k, since no more than k copies of a row can appear in the top k.
    vector_counts = vectors.groupBy("vec_id", "values").agg(
        F.least(F.count("*"), F.lit(k)).alias("n_copies")
    )
    index_blocks = (
        vector_counts.withColumn("block", assign_block(n_index_blocks))
        .groupBy("block")
        .applyInArrow(
            _build_index_block,
            "block long, vec_ids array<long>, lowest array<long>, n_bits long, slices binary",
        )
        .select("*", explode_block_ids(n_query_blocks))
        .withColumn("pair", F.col("block") * n_query_blocks + F.col("partner"))
    )
    query_blocks = (
        queries.groupBy(assign_block(n_query_blocks))
        .agg(F.collect_list(F.struct("vec_id", "values")).alias("queries"))
        .select("*", explode_block_ids(n_index_blocks))
        .select(
            (F.col("partner").cast("long") * n_query_blocks + F.col("block")).alias(
                "pair"
            ),
            "queries",
        )
    )
    pairs = index_blocks.repartition(n_tasks, "pair").join(
        query_blocks.repartition(n_tasks, "pair").hint("merge"), "pair"
    )
    local_top_k = pairs.mapInArrow(
        partial(_search_top_k, k), "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _choose_num_query_blocks(
    n_queries: int, queries_per_block: int, n_index_blocks: int, n_tasks: int
) -> int:
    """Use as few query blocks as possible without leaving tasks idle, since each one replicates the index."""
    blocks_for_parallelism = min(
        PAIRS_PER_TASK * n_tasks / n_index_blocks, n_queries / MIN_QUERIES_PER_BLOCK
    )
    return math.ceil(max(1, n_queries / queries_per_block, blocks_for_parallelism))


def _quantise_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    components = F.col("embedding").cast("array<double>")
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        components, lambda x: F.abs(x) < math.inf
    )

    def quantise(x: Column) -> Column:
        in_range = F.abs(x * scale) < 2.0**62
        return F.when(in_range, F.floor(x * scale)).otherwise(
            F.raise_error("a component is too large")
        )

    values = F.transform(components, quantise).alias("values")
    return vectors.where(is_valid).select(F.col("vec_id").cast("long"), values)


def _build_index_block(rows: pa.Table) -> pa.Table:
    rows = rows.take(lengths_to_segment_ids(rows["n_copies"].to_numpy())).sort_by(
        "vec_id"
    )
    vectors = rows["values"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = np.zeros((len(rows), max(lengths.max(), 1)), np.int64)
    values[lengths_to_segment_ids(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    index = BitSlicedIndex.of(values)
    return pa.table(
        {
            "block": rows["block"][:1],
            "vec_ids": [rows["vec_id"].to_numpy()],
            "lowest": [index.lowest],
            "n_bits": [index.slices.shape[1]],
            "slices": [index.slices.tobytes()],
        }
    )


def _search_top_k(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pair in (row for batch in batches for row in batch.to_struct_array()):
        vec_ids = pair["vec_ids"].values.to_numpy()
        min_values = pair["lowest"].values.to_numpy()
        slices = np.frombuffer(pair["slices"].as_py(), "<u8").reshape(
            len(min_values), pair["n_bits"].as_py(), -1
        )
        index, results = BitSlicedIndex(slices, min_values), {
            "query_id": [],
            "vec_id": [],
            "score": [],
        }
        for query in (scalar.as_py() for scalar in pair["queries"].values):
            rows, scores = index.top(
                np.array(query["values"], np.int64),
                k,
                pack_bitmap(vec_ids != query["vec_id"]),
            )
            results["query_id"] += [query["vec_id"]] * len(rows)
            results["vec_id"] += vec_ids[rows].tolist()
            results["score"] += scores
        yield pa.record_batch(
            {name: pa.array(values, pa.int64()) for name, values in results.items()}
        )
