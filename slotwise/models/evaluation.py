"""Evaluate the tap model on a held-out week."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.numbers import safe_divide
from slotwise.models.logistic import PredictionMetrics, measure
from slotwise.models.tap_model import (
    MODEL_INPUTS,
    TAP_PROBABILITY,
    fit_tap_model,
    score_taps,
)
from slotwise.operators.copies import get_row_weight, count_copies
from slotwise.operators.literals import create_literal_df
from slotwise.schemas import LABEL_COLUMN
from slotwise.session import map_concurrently
from slotwise.storage.scratch import stashed

_IMPORTANCE_SCHEMA = (
    "importance_rank long, feature string, log_loss_without double, auc_without double"
)


def compute_calibration(scored: DataFrame, n_bins: int = 20) -> DataFrame:
    """Compute predicted and observed tap rates per equal-width probability bin, and the share of taps in or above it."""
    weight = get_row_weight(scored)
    probability = F.col(TAP_PROBABILITY)
    bin_stats = scored.groupBy(F.floor(probability * n_bins).alias("band")).agg(
        F.sum(weight).alias("n_rows"),
        F.sum(weight * F.col(LABEL_COLUMN)).alias("n_tapped"),
        safe_divide(F.sum(weight * probability), F.sum(weight)).alias(
            "mean_probability"
        ),
    )
    window = Window.partitionBy(F.col("band").isNull())
    capture_rate = safe_divide(
        F.sum("n_tapped").over(window.orderBy(F.desc("band"))),
        F.sum("n_tapped").over(window),
    )
    return bin_stats.withColumns(
        {"tap_rate": safe_divide("n_tapped", "n_rows"), "tap_capture": capture_rate}
    )


def calibration_on_next(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Fit a model on ``train_df`` and run :func:`compute_calibration` on its ``test_df`` predictions."""
    return compute_calibration(score_taps(fit_tap_model(train_df), test_df))


def input_importance(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Rank features by drop-column importance: the log loss increase on ``test_df`` after refitting without each.

    Unlike permutation importance, refitting never scores impossible rows such as taps
    without prints. Redundant features rank low. The metrics are null unless
    ``test_df`` contains both classes.
    """
    spark = train_df.sparkSession
    with (
        stashed(count_copies(train_df, *MODEL_INPUTS, LABEL_COLUMN)) as weighted_train,
        stashed(count_copies(test_df, *MODEL_INPUTS, LABEL_COLUMN)) as weighted_test,
    ):

        def evaluate_without(excluded_features: Sequence[str]) -> PredictionMetrics:
            null_columns = {
                name: F.lit(None).cast(weighted_train.schema[name].dataType)
                for name in excluded_features
            }
            model = fit_tap_model(weighted_train.withColumns(null_columns))
            return measure(
                score_taps(model, weighted_test.withColumns(null_columns)),
                LABEL_COLUMN,
                TAP_PROBABILITY,
            )

        baseline, *ablations = map_concurrently(
            spark, evaluate_without, [[], *([name] for name in MODEL_INPUTS)]
        )
    ranked = sorted(
        zip(MODEL_INPUTS, ablations), key=lambda trial: -(trial[1].log_loss or 0)
    )
    rows = [
        (rank, name, metrics.log_loss, metrics.auc)
        for rank, (name, metrics) in enumerate(ranked, 1)
    ]
    return create_literal_df(spark, rows, _IMPORTANCE_SCHEMA).withColumns(
        {
            "log_loss_increase": F.col("log_loss_without") - F.lit(baseline.log_loss),
            "auc_drop": F.lit(baseline.auc) - F.col("auc_without"),
        }
    )
