"""Position-based click model that separates offer attractiveness from position bias."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.features.training import aggregate_impressions
from slotwise.functions.nulls import all_not_null
from slotwise.functions.numbers import zero_if_null, safe_divide, sum_if
from slotwise.models.newton import fit_to_totals
from slotwise.schemas import USER_OFFER_DAY_KEYS
from slotwise.storage.scratch import stash, stashed


def fit_position_bias(events: Events, n_slots: int = 4) -> DataFrame:
    """Fit tap rate = offer ``appeal`` * slot ``attention`` (position bias, normalised to 1 in the first slot).

    Fitted tap totals match the observed totals for every offer and slot; those with no taps get 0.
    Given the position biases, each appeal has a closed form over that offer's rows. The solver therefore
    iterates only on the few biases, and offers are never collected to the driver.
    """
    position = F.col("position")
    counts_df = stash(
        aggregate_impressions(events)
        .where(
            all_not_null(USER_OFFER_DAY_KEYS)
            & position.between(0, n_slots - 1)
            & (F.col("n_prints") > 0)
        )
        .groupBy("value_prop", "position")
        .agg(
            F.sum("n_prints").alias("n_prints"),
            sum_if(F.col("n_taps") > 0, F.col("n_prints")).alias("n_tapped"),
        )
    )
    bias = F.get(
        F.lit(_estimate_position_bias(counts_df, n_slots)), position.cast("int")
    )
    offer_window = Window.partitionBy("value_prop")
    appeal = zero_if_null(
        safe_divide(
            F.sum("n_tapped").over(offer_window),
            F.sum(F.col("n_prints") * bias).over(offer_window),
        )
    )
    fitted_df = counts_df.withColumns({"appeal": appeal, "attention": bias})
    return fitted_df.withColumn("fitted_rate", F.col("appeal") * F.col("attention"))


def _estimate_position_bias(counts_df: DataFrame, n_slots: int) -> list[float]:
    slot_totals_df = counts_df.groupBy("position").agg(
        F.sum("n_tapped").alias("taps"), F.sum("n_prints").alias("prints")
    )
    tapped_slots = sorted(slot_totals_df.where(F.col("taps") > 0).collect())
    if not tapped_slots:
        return [0.0] * n_slots
    positions, taps, prints = zip(*tapped_slots)
    prints_by_slot = F.array(
        *(
            sum_if(F.col("position") == position, F.col("n_prints"))
            for position in positions
        )
    )
    offers_df = counts_df.groupBy("value_prop").agg(
        F.sum("n_tapped").alias("taps"), prints_by_slot.alias("prints")
    )
    with stashed(offers_df.where(F.col("taps") > 0)) as tapped_offers_df:
        tap_rates = np.divide(taps, prints)
        weights = fit_to_totals(
            np.array(taps, float),
            partial(_compute_expected_taps, tapped_offers_df),
            start=tap_rates,
        )
    bias_by_position = dict(zip(positions, (weights / weights[0]).tolist()))
    return [bias_by_position.get(position, 0.0) for position in range(n_slots)]


def _compute_expected_taps(
    offers_df: DataFrame, biases: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected taps per slot and their Jacobian, allocating each offer's taps by bias-weighted prints."""
    n_slots = len(biases)
    exposures = F.zip_with(
        "prints", F.lit(biases.tolist()), lambda prints, bias: prints * bias
    )
    shares = F.transform(
        exposures,
        lambda exposure: exposure
        / F.aggregate(exposures, F.lit(0.0), lambda acc, x: acc + x),
    )
    product_exprs = [
        f"sum(taps * shares[{row}] * shares[{column}])"
        for row in range(n_slots)
        for column in range(n_slots)
    ]
    outer_product_sum = np.reshape(
        offers_df.withColumn("shares", shares).selectExpr(*product_exprs).first(),
        (n_slots, n_slots),
    )
    expected_taps = outer_product_sum.sum(axis=1)
    return expected_taps, np.diag(expected_taps) - outer_product_sum
