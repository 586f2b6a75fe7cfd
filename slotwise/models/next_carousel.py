"""Next-carousel ranking and offer recommendations for each user."""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.features.training import aggregate_impressions, label
from slotwise.functions.nulls import all_not_null
from slotwise.functions.numbers import safe_divide
from slotwise.models.logistic import FeatureSpec, fit_logistic, with_probability
from slotwise.models.profiles import USER_OFFER_FEATURES, build_user_offer_profiles
from slotwise.operators.copies import count_copies
from slotwise.operators.joins import join_lookup
from slotwise.operators.ranks import with_row_index
from slotwise.operators.unions import union_all
from slotwise.periods import Periods
from slotwise.reports.offers import count_shared_tappers, get_distinct_tappers
from slotwise.schemas import LABEL_COLUMN, USER_OFFER_KEYS, SLOT_KEYS
from slotwise.storage.scratch import stash, stashed

SLOTS = 4
PROFILE_WEEKS = 4
# Shrinkage prior: an offer needs about this many tappers before its similarities are reliable.
NEIGHBOUR_PRIOR_USERS = 20
POPULARITY_WEIGHT = 0.1
# Limits each tile of the similarity matrix to 32 MB, with one column per offer in the tile.
CELLS_PER_TILE = 4_000_000
MAX_CACHED_LISTS = 100_000

_FEATURE_SPEC = FeatureSpec(
    USER_OFFER_FEATURES, {"offer": "value_prop", "slot": "position"}
)


def _select_top_offers_per_user(scored_df: DataFrame, top_k: int) -> DataFrame:
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "value_prop")
    ranked_df = scored_df.withColumn(
        "offer_rank", F.row_number().over(rank_window)
    ).where(F.col("offer_rank") <= top_k)
    return ranked_df.select(
        "user_id", F.col("offer_rank").cast("long"), "value_prop", "score"
    )


def choose_carousel(
    events: Events, periods: Periods, n_slots: int = SLOTS
) -> DataFrame:
    """Return each user's top offers by tap probability, among those seen in the four weeks before the pivot.

    The model is trained on the label period's prints, using profiles as of the start of that period.
    Position is a model feature and is set to 0 for scoring, so offers are not penalised for having
    been shown in later slots.
    """

    def build_candidates(as_of: Periods) -> DataFrame:
        return build_user_offer_profiles(events, as_of.pivot, PROFILE_WEEKS).where(
            F.col("n_prints") > 0
        )

    labelled_df = label(
        aggregate_impressions(
            events.where(periods.in_label() & all_not_null(USER_OFFER_KEYS))
        ),
        fan_out=False,
    )
    with stashed(
        count_copies(labelled_df, *SLOT_KEYS, LABEL_COLUMN).join(
            build_candidates(periods.previous()), USER_OFFER_KEYS
        )
    ) as training_df:
        model = fit_logistic(training_df, LABEL_COLUMN, _FEATURE_SPEC)
    candidates_df = build_candidates(periods).withColumn("position", F.lit(0))
    top_offers_df = _select_top_offers_per_user(
        with_probability(model, candidates_df, "score"), n_slots
    )
    return top_offers_df.select(
        "user_id", (F.col("offer_rank") - 1).alias("position"), "value_prop", "score"
    )


def recommend_untapped(taps: DataFrame, top_k: int = SLOTS) -> DataFrame:
    """Recommend the top untapped offers for each user with taps, using item-based collaborative filtering.

    An offer's score is its mean similarity to the user's tapped offers (the smoothed fraction of their
    tappers who also tapped it), plus a small popularity term. Tasks score each user's offer list against
    one catalogue tile and keep only the top k, which avoids shuffling the full candidate set.
    """
    tappers_df = get_distinct_tappers(taps)
    offers_df = with_row_index(
        tappers_df.groupBy("value_prop").count(), ["value_prop"], "place"
    )
    offer_index_df = offers_df.select("value_prop", "place")
    user_offers_df = stash(
        join_lookup(tappers_df, offer_index_df, ["value_prop"], spread_by="user_id")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("place")).alias("own"))
    )
    similarities_df = stash(
        count_shared_tappers(tappers_df)
        .join(offer_index_df.toDF("offer_a", "own"), "offer_a")
        .join(offer_index_df.toDF("offer_b", "place"), "offer_b")
        .select(
            "own",
            "place",
            (F.col("n_both") / (F.col("n_a") + NEIGHBOUR_PRIOR_USERS)).alias("share"),
        )
    )
    n_offers = offers_df.count()
    popularity_df = offers_df.withColumn(
        "base", POPULARITY_WEIGHT * safe_divide("count", F.lit(user_offers_df.count()))
    )
    tile_width = max(CELLS_PER_TILE // max(n_offers, 1), 1)

    def score_tile(tile_start: int) -> DataFrame:
        in_tile = F.col("place").between(tile_start, tile_start + tile_width - 1)
        tile = popularity_df.where(in_tile).toArrow().sort_by("place")
        entries = similarities_df.where(in_tile).toArrow()
        similarity_matrix = np.zeros((n_offers, len(tile)))
        similarity_matrix[
            entries["own"].to_numpy(), entries["place"].to_numpy() - tile_start
        ] = entries["share"].to_numpy()
        np.fill_diagonal(similarity_matrix[tile_start:], -np.inf)
        return stash(
            _select_top_offers_in_tile(user_offers_df, similarity_matrix, tile, top_k)
        )

    return _select_top_offers_per_user(
        union_all(map(score_tile, range(0, max(n_offers, 1), tile_width))), top_k
    )


def _select_top_offers_in_tile(
    user_offers_df: DataFrame, similarity_matrix: np.ndarray, tile: pa.Table, top_k: int
) -> DataFrame:
    """Return each user's top offers within ``tile``.

    ``similarity_matrix`` has one row per offer, with self-similarity set to -inf to exclude tapped offers.
    The UDF is nested so that it is serialised with the job and executors need not import this package.
    """
    popularity_scores = tile["base"].to_numpy()
    offer_names = tile["value_prop"].combine_chunks()

    def get_top_offers(
        tapped_indices: tuple[int, ...],
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = similarity_matrix[tapped_indices, :].mean(axis=0) + popularity_scores
        top_indices = np.argsort(-scores, kind="stable")[
            : min(top_k, np.isfinite(scores).sum())
        ]
        return top_indices, scores[top_indices]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_top_offers_cached = lru_cache(MAX_CACHED_LISTS)(get_top_offers)
        for batch in batches:
            top_indices, scores = zip(
                *(
                    get_top_offers_cached(tuple(offers))
                    for offers in batch["own"].to_pylist()
                )
            )
            user_ids = np.repeat(
                batch["user_id"].to_numpy(), list(map(len, top_indices))
            )
            offers = offer_names.take(np.concatenate(top_indices))
            yield pa.record_batch(
                {
                    "user_id": user_ids,
                    "value_prop": offers,
                    "score": np.concatenate(scores),
                }
            )

    return user_offers_df.mapInArrow(
        score_batches, "user_id long, value_prop string, score double"
    )
