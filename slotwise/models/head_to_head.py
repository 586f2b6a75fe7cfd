"""Rate offers from pairwise comparisons of tapped and untapped offers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.models.newton import find_fixed_point
from slotwise.operators.pairs import count_cooccurrences
from slotwise.operators.ranks import with_row_index
from slotwise.operators.unions import union_all
from slotwise.reports.offers import aggregate_exposures
from slotwise.schemas import USER_OFFER_DAY_KEYS, PRINTS, TAPS
from slotwise.storage.scratch import stash, stashed


def rate_offers(events: Events) -> DataFrame:
    """Return each offer's wins, losses and Bradley-Terry ``strength``. Strengths sum to 1.

    For each user and day, every offer shown and tapped beats every offer shown but not tapped.
    The fit adds one pseudo-win in each direction for every pair of offers, which keeps ratings finite and
    unique even for an offer with no wins or no losses. Pseudo-wins are never materialised: observed
    wins stay in a sparse table, and only one weight per offer is carried between iterations.
    """
    exposures = aggregate_exposures(events.log(PRINTS, TAPS)).select(
        *USER_OFFER_DAY_KEYS, (F.col("n_taps") > 0).alias("tapped")
    )
    with stashed(exposures) as stashed_exposures:
        pair_counts = count_cooccurrences(
            stashed_exposures,
            ["user_id", "day"],
            "value_prop",
            F.col("tapped"),
            ~F.col("tapped"),
        )
        wins = stash(pair_counts.toDF("value_prop", "rival", "won"))
    results = union_all([wins, wins.toDF("rival", "value_prop", "lost")]).fillna(0)
    totals = results.groupBy("value_prop").agg(
        F.sum("won").alias("n_wins"), F.sum("lost").alias("n_losses")
    )
    indexed_totals = with_row_index(totals, ["value_prop"], "place")

    offer_indices = indexed_totals.select("value_prop", "place")
    results_by_offer = (
        results.join(offer_indices, "value_prop")
        .join(offer_indices.toDF("rival", "rival_place"), "rival")
        .groupBy("place")
        .agg(
            F.sort_array(F.collect_list(F.struct("rival_place", "won", "lost"))).alias(
                "games"
            )
        )
    )
    with stashed(results_by_offer) as comparisons:
        strength = np.exp(
            find_fixed_point(
                lambda log_strength: _compute_strength_updates(
                    comparisons, np.exp(log_strength)
                ),
                np.zeros(indexed_totals.count()),
            )
        )
    ratings = pa.table(
        {"place": np.arange(len(strength)), "strength": strength / strength.sum()}
    )
    return indexed_totals.join(
        events.prints.sparkSession.createDataFrame(ratings), "place"
    ).drop("place")


def _compute_strength_updates(
    comparisons: DataFrame, strength: np.ndarray
) -> np.ndarray:
    """Compute a half step of Newman's iteration (2023) in log space. Full steps could make two offers oscillate forever.

    The task functions are nested so they are serialised with the job and executors need not import this package.
    """

    def compute_step(index: int, results: pa.StructArray) -> float:
        opponents, wins, losses = (field.to_numpy() for field in results.flatten())
        p_win = strength[index] / (strength[index] + strength)
        p_loss = strength / (strength[index] + strength)
        p_win[index] = p_loss[index] = 0
        return (
            np.log(
                (p_loss.sum() + wins @ p_loss[opponents])
                / (p_win.sum() + losses @ p_win[opponents])
            )
            / 2
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = [
                compute_step(index.as_py(), results.values)
                for index, results in zip(*batch.columns)
            ]
            yield pa.record_batch({"place": batch["place"], "step": steps})

    return (
        comparisons.mapInArrow(process_batches, "place long, step double")
        .toArrow()
        .sort_by("place")["step"]
        .to_numpy()
    )
