"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingles are deduplicated into a single *set*.
2. PartEnum signatures prune nearly all sets and nearly all remaining pairs, with no false negatives.
3. Candidate sets are clustered and partitioned into *tiles* of bounded size. A set *probes* the tiles
   of each cluster it shares a signature with, and is compared exactly against the sets in them.
4. The resulting links are grouped into connected components.

No step materializes all pairs in a group, and a task holds at most one tile and an equal-sized batch of probes.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.arrays import to_struct_array, lengths_to_offsets
from slotwise.llm.components import connected_components
from slotwise.llm.documents import (
    document_key,
    unique_column_name,
    join_document_results,
)
from slotwise.llm.partenum import ShingleSets, find_shared_signatures
from slotwise.llm.set_tiles import (
    MIN_SET_WEIGHT,
    LINKS_SCHEMA,
    TILE_WEIGHT,
    TileMember,
    link_tiles,
)
from slotwise.llm.words import map_text_chunks
from slotwise.session import get_parallelism
from slotwise.storage.scratch import stash

SCOUTS_PER_CLUSTER = 32


def similarity_join(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    A document's shingles are its distinct n-grams of ``width`` words, with ASCII letters lowercased; a
    shorter text is a single shingle. Two rows are linked if the Jaccard similarity of their shingle sets
    is at least ``threshold``. ``n_links`` counts the other rows linked to a row, including duplicates.
    ``component_id`` is the smallest id in the row's connected component, or null if all its ids are null.
    A null or blank text has no shingles and no links. ``documents`` is scanned three times.

    Sets are identified by 64-bit fingerprints. Counting the links among n distinct near-duplicates takes
    n * n / 2 comparisons, computed as matrix products; :func:`drop_near_duplicates` avoids this cost.
    """
    linked = _Join.of(documents, width, threshold).classes(count_links=True)
    component_id = F.coalesce("first.doc_id", "doc_id").alias("component_id")
    return linked.select(
        "doc_id",
        "n_shingles",
        component_id,
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per :func:`similarity_join` component, choosing the smallest id (nulls last).

    Rows without words have no links and are all kept. Sets already known to be connected are not
    compared, so the cost is linear in the size of a group of near-duplicates.
    """
    linked = (
        _Join.of(documents, width, threshold)
        .classes(count_links=False)
        .where(F.col("first").isNotNull())
    )
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("text_hash") == F.col("first.text_hash")
    )
    key_counts = linked.groupBy("doc_id", "text_hash", is_first.alias("is_first")).agg(
        F.count("*").alias("n_rows")
    )
    duplicate_keys = stash(
        key_counts.where(~F.col("is_first") | (F.col("n_rows") > 1)).drop("n_rows")
    )

    temp_col = unique_column_name(documents, "verdict")
    unique_docs = join_document_results(
        documents, duplicate_keys, temp_col, "left_anti"
    )
    repeated_representatives = duplicate_keys.where("is_first")
    if repeated_representatives.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_document_results(documents, repeated_representatives, temp_col, "inner")
        .dropDuplicates([temp_col])
        .drop(temp_col)
    )


def _compute_set_metadata(width: int, texts: list[bytes]) -> pa.Array:
    sets = ShingleSets.of(texts, width)
    return to_struct_array(set_id=sets.ids(), n_shingles=sets.sizes)


def _serialize_shingle_sets(width: int, texts: list[bytes]) -> pa.Array:
    sets = ShingleSets.of(texts, width)
    serialized = [
        shingles.tobytes()
        for shingles in np.split(sets.shingles, lengths_to_offsets(sets.sizes)[1:-1])
    ]
    return to_struct_array(
        set_id=sets.ids(), shingles=pa.array(serialized, pa.binary())
    )


@dataclass(frozen=True)
class _Join:
    """Intermediate state of a similarity join.

    ``rows`` maps each document to its ``set_id``. ``sets`` holds each set's ``n_copies`` and its
    representative document, ``first``.
    """

    documents: DataFrame
    width: int
    threshold: Fraction
    rows: DataFrame
    sets: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, width: int, threshold: float) -> "_Join":
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must lie in (0, 1]"
            )
        set_metadata = map_text_chunks(
            partial(_compute_set_metadata, width), "set_id long, n_shingles long"
        ).alias("set")
        rows = stash(
            documents.select(*document_key(), set_metadata).select(
                "doc_id", "text_hash", "set.*"
            )
        )
        sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
        sets = (
            rows.where(F.col("n_shingles") > 0)
            .groupBy("set_id", "n_shingles")
            .agg(F.count("*").alias("n_copies"), F.min(sort_key).alias("first"))
        )
        return cls(
            documents,
            width,
            Fraction(threshold).limit_denominator(1_000_000),
            rows,
            stash(sets),
        )

    def classes(self, *, count_links: bool) -> DataFrame:
        """Return ``rows`` with ``n_links`` and the component's representative, ``first``; both are null if unlinked."""
        n_shingles = self.rows.agg(F.sum("n_shingles")).first()[0] or 0
        shared_signatures = find_shared_signatures(
            self.documents, self.width, self.threshold, n_shingles
        )
        candidates = stash(
            shared_signatures.join(self.sets, "set_id").withColumn(
                "is_connected", F.lit(False)
            )
        )
        shingles = self._shingles(candidates)
        if not count_links:
            shingles = stash(shingles)
            candidates = self._with_crowds_connected(candidates, shingles)
        links = self._links(
            candidates,
            _compute_cluster_sizes(candidates),
            shingles,
            may_visit=F.lit(True),
        )

        known_links = candidates.where("is_connected").select("set_id", "cluster")
        roots = connected_components(
            links.select("set_id", "linked_to").union(known_links)
        ).toDF("set_id", "root")
        members = stash(
            self.sets.join(roots, "set_id", "left")
            .where(F.col("root").isNotNull() | (F.col("n_copies") > 1))
            .join(
                links.groupBy("set_id").agg(F.sum("n_links").alias("n_links")),
                "set_id",
                "left",
            )
            .select(
                "set_id",
                "first",
                F.coalesce("root", "set_id").alias("root"),
                (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias(
                    "n_links"
                ),
            )
        )
        # Materialize first, because AQE only splits a skewed key in a join that does not also aggregate.
        representatives = stash(
            members.groupBy("root").agg(F.min("first").alias("first"))
        )
        return self.rows.join(
            members.drop("first").join(representatives, "root"), "set_id", "left"
        )

    def _shingles(self, candidates: DataFrame) -> DataFrame:
        """Return ``set_id``, ``n_copies`` and ``shingles`` for each candidate, using its representative's text."""
        representatives = candidates.select("first.doc_id", "first.text_hash")
        texts = join_document_results(
            self.documents.select("doc_id", "text"),
            representatives,
            "first",
            "left_semi",
        )
        serialized = map_text_chunks(
            partial(_serialize_shingle_sets, self.width), "set_id long, shingles binary"
        )
        shingles = (
            texts.select(serialized.alias("set"))
            .select("set.*")
            .dropDuplicates(["set_id"])
        )
        return shingles.hint("merge").join(
            candidates.select("set_id", "n_copies"), "set_id"
        )

    def _with_crowds_connected(
        self, candidates: DataFrame, shingles: DataFrame
    ) -> DataFrame:
        """Find components within multi-tile clusters by probing with only a small sample of each cluster's sets.

        Each large component becomes a cluster flagged ``is_connected``, whose sets need not probe each other.
        """
        large_clusters = _compute_cluster_sizes(candidates).where(F.col("n_tiles") > 1)
        if large_clusters.isEmpty():
            return candidates
        is_sampled = F.pmod(F.xxhash64("set_id"), F.col("n_sets")) < SCOUTS_PER_CLUSTER
        links = self._links(candidates, large_clusters, shingles, may_visit=is_sampled)
        roots = connected_components(links.select("set_id", "linked_to")).toDF(
            "set_id", "root"
        )
        updated_cols = {
            "cluster": F.coalesce("root", "cluster"),
            "is_connected": F.col("root").isNotNull(),
        }
        return stash(
            candidates.join(_filter_large_components(roots), "set_id", "left")
            .withColumns(updated_cols)
            .drop("root")
        )

    def _links(
        self,
        candidates: DataFrame,
        clusters: DataFrame,
        shingles: DataFrame,
        may_visit: Column,
    ) -> DataFrame:
        """Compare the candidates in ``clusters``, each pair at most once. See :func:`link_tiles` for the output."""
        tiled_sets = candidates.join(clusters, "cluster").withColumn(
            "tile", F.pmod("set_id", "n_tiles")
        )
        probe_sets = tiled_sets.where(may_visit)

        # Within a cluster, a set probes the tiles before its own. Across clusters, the smaller one probes the larger.
        cluster_order = F.struct("n_sets", "cluster")
        signature = F.explode("signatures").alias("signature")
        target_clusters = tiled_sets.select(
            signature, cluster_order.alias("host"), "n_tiles"
        ).distinct()
        # Near-duplicates share most signatures, so group the sets to look up each signature once per tile.
        inter_cluster_probes = (
            probe_sets.select("set_id", cluster_order.alias("home"), "tile", signature)
            .groupBy("signature", "home", "tile")
            .agg(F.collect_list("set_id").alias("sets"))
            .join(target_clusters, "signature")
            .where(F.col("home") < F.col("host"))
            .groupBy("home", "tile", "host", "n_tiles")
            .agg(F.array_distinct(F.flatten(F.collect_list("sets"))).alias("sets"))
            .select(F.explode("sets").alias("set_id"), "host.cluster", "n_tiles")
        )
        intra_cluster_probes = probe_sets.where(
            ~F.col("is_connected") & (F.col("tile") > 0)
        )
        probes = inter_cluster_probes.union(
            intra_cluster_probes.select("set_id", "cluster", "tile")
        )
        target_tile = F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))

        tile_members = (
            tiled_sets.select(
                "set_id", "cluster", "tile", F.lit(False).alias("is_visitor")
            )
            .union(probes.select("set_id", "cluster", target_tile, F.lit(True)))
            .join(shingles.hint("merge"), "set_id")
            .select(*TileMember._fields)
            .repartition(get_parallelism(candidates.sparkSession), "cluster", "tile")
            .sortWithinPartitions("cluster", "tile", "is_visitor")
        )
        return stash(
            tile_members.mapInArrow(partial(link_tiles, self.threshold), LINKS_SCHEMA)
        )


def _compute_cluster_sizes(candidates: DataFrame) -> DataFrame:
    """Return the number of sets (``n_sets``) and required tiles (``n_tiles``) for each ``cluster``."""
    weight = F.sum(F.greatest("n_shingles", F.lit(MIN_SET_WEIGHT)))
    sizes = [
        F.count("*").alias("n_sets"),
        F.ceil(weight / TILE_WEIGHT).alias("n_tiles"),
    ]
    return stash(candidates.groupBy("cluster").agg(*sizes))


def _filter_large_components(roots: DataFrame) -> DataFrame:
    """Keep only components large enough to reduce probing, since many small clusters would each need probing."""
    large_components = (
        roots.groupBy("root").count().where(F.col("count") > SCOUTS_PER_CLUSTER)
    )
    return roots.join(stash(large_components), "root", "left_semi")
