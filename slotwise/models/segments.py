"""User segmentation based on tapped offers."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotwise.functions.nulls import all_not_null
from slotwise.operators.joins import join_lookup
from slotwise.operators.ranks import with_row_index
from slotwise.schemas import USER_OFFER_KEYS
from slotwise.storage.scratch import stash

MAX_SEEDS = 10


class Segments(NamedTuple):
    """Clustering result: ``members`` has one row per user, and ``centres`` each centroid's ``weight`` per offer."""

    members: DataFrame
    centres: DataFrame


def segment_users(taps_df: DataFrame, n_segments: int = 5) -> Segments:
    """Cluster users with k-means on their L2-normalised tap counts per offer.

    Normalisation makes segments reflect preference rather than volume. Each member row includes
    ``n_taps`` and the ``distance`` to the segment's centroid, the exact mean of its members' vectors.
    """
    counts_df = stash(
        taps_df.where(all_not_null(USER_OFFER_KEYS)).groupBy(*USER_OFFER_KEYS).count()
    )
    # Take the square root of an exact ratio so that proportional counts get identical weights.
    squared_count = F.pow("count", 2)
    weights_df = counts_df.withColumn(
        "weight",
        F.sqrt(
            squared_count / F.sum(squared_count).over(Window.partitionBy("user_id"))
        ),
    )
    assignments_df = stash(
        weights_df.join(
            _assign_clusters(_build_feature_vectors(weights_df), n_segments), "user_id"
        )
    )
    centroids_df = stash(_compute_centroids(assignments_df))
    return Segments(
        _compute_centroid_distances(assignments_df, centroids_df), centroids_df
    )


def _build_feature_vectors(weights_df: DataFrame) -> DataFrame:
    """Build a sparse ``features`` vector for each user, with one dimension per offer."""
    offer_index_df = with_row_index(
        weights_df.select("value_prop").distinct(), ["value_prop"], "index"
    )
    entries_df = (
        join_lookup(weights_df, offer_index_df, ["value_prop"], spread_by="user_id")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct("index", "weight"))).alias("entries"))
    )
    features = _sparse_vector(
        offer_index_df.count(), F.col("entries.index"), F.col("entries.weight")
    )
    return stash(entries_df.select("user_id", features.alias("features")))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column.

    MLlib has no column function for this; parsing the serialised form keeps execution in the JVM.
    """
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_struct = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.from_json(
        F.to_json(F.struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def _assign_clusters(vectors_df: DataFrame, n_segments: int) -> DataFrame:
    """Assign each user a ``segment``, retrying with a new seed if k-means leaves an avoidable empty cluster."""
    n_clusters = vectors_df.select("features").distinct().limit(n_segments).count()
    if n_clusters < 2:
        return vectors_df.select("user_id", F.lit(0).cast("long").alias("segment"))
    for seed in range(MAX_SEEDS):
        model = KMeans(
            k=n_clusters, seed=seed, initSteps=3 + seed, maxIter=100, tol=1e-3
        ).fit(vectors_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model.transform(vectors_df).select(
                "user_id", F.col("prediction").cast("long").alias("segment")
            )
    raise ArithmeticError(
        f"none of {MAX_SEEDS} starts filled all {n_clusters} segments"
    )


def _compute_centroids(assignments_df: DataFrame) -> DataFrame:
    """Compute each segment's centroid as the mean ``weight`` per offer across its members."""
    segment_sizes_df = assignments_df.groupBy("segment").agg(
        F.count_distinct("user_id").alias("n_members")
    )
    return (
        assignments_df.groupBy("segment", "value_prop")
        .agg(F.sum("weight").alias("total_weight"))
        .join(F.broadcast(segment_sizes_df), "segment")
        .select(
            "segment",
            "value_prop",
            (F.col("total_weight") / F.col("n_members")).alias("weight"),
        )
    )


def _compute_centroid_distances(
    assignments_df: DataFrame, centroids_df: DataFrame
) -> DataFrame:
    """Compute each user's Euclidean distance to their centroid.

    User vectors have unit norm, so only the dot product and the centroid's norm are needed.
    """
    squared_norms_df = centroids_df.groupBy("segment").agg(
        F.sum(F.pow("weight", 2)).alias("squared_length")
    )
    centroid_weights_df = centroids_df.withColumnRenamed("weight", "centre")
    users_df = (
        join_lookup(
            assignments_df,
            centroid_weights_df,
            ["segment", "value_prop"],
            spread_by="user_id",
        )
        .groupBy("user_id", "segment")
        .agg(
            F.sum("count").alias("n_taps"),
            F.sum(F.col("weight") * F.col("centre")).alias("product"),
        )
        .join(F.broadcast(squared_norms_df), "segment")
    )
    distance = F.sqrt(
        F.greatest(1 - 2 * F.col("product") + F.col("squared_length"), F.lit(0.0))
    )
    return users_df.select("user_id", "n_taps", "segment", distance.alias("distance"))
