"""Walk-forward backtesting: tune and refit the tap model each week, then evaluate it on the next."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.features.training import build_weighted_features
from slotwise.functions.numbers import safe_divide
from slotwise.models.logistic import measure, row_log_loss
from slotwise.models.tap_model import (
    MODEL_INPUTS,
    TAP_PROBABILITY,
    fit_tap_model,
    score_taps,
)
from slotwise.operators.copies import count_copies, weighted_sum
from slotwise.operators.literals import create_literal_df
from slotwise.operators.unions import union_all
from slotwise.periods import Periods
from slotwise.schemas import LABEL_COLUMN
from slotwise.session import map_concurrently
from slotwise.storage.lake import Lake
from slotwise.storage.scratch import stashed

CANDIDATE_PENALTIES = (30.0, 3.0, 300.0)
VALIDATION_DAYS = 2

_CANDIDATES_SCHEMA = (
    "pivot_date date, penalty double, log_loss double, is_chosen boolean"
)
_RESULTS_SCHEMA = (
    "pivot_date date, n_train long, n_test long, n_tapped long, "
    "baseline_log_loss double, log_loss double, auc double, settings string"
)


def backtest(
    lake: Lake,
    events: Events,
    test_periods: Sequence[Periods],
    penalties: Sequence[float] = CANDIDATE_PENALTIES,
) -> DataFrame:
    """For each test pivot, tune and fit on the training table of the pivot before, and measure on its own.

    The penalty is chosen on the last two days of the training week, with candidates fitted on the
    days before, so the test week has no say in it; without validation rows the first candidate
    stands. The audit tables ``backtest_candidates`` and ``backtest_predictions`` keep the evidence.
    """
    if not test_periods:
        raise ValueError("at least one week to test on is needed")
    with stashed(_build_training_tables(events, test_periods)) as features, stashed(
        _aggregate_inputs(features)
    ) as inputs:
        folds = [
            _Fold(
                periods.pivot,
                _filter_by_pivot(inputs, periods.previous()),
                _filter_by_pivot(features, periods),
            )
            for periods in test_periods
        ]
        best_penalties = _tune_penalties(lake, folds, penalties)
        scored = map_concurrently(
            lake.spark, lambda fold: fold.predictions(best_penalties[fold.pivot]), folds
        )
        predictions_table = lake.audit("backtest_predictions", "pivot_date")
        predictions_table.replace_partitions(
            union_all(scored), also=best_penalties, arranged=True
        )
        stored_predictions = predictions_table.sized()

        def evaluate_fold(fold: _Fold) -> tuple:
            metrics = _compute_test_metrics(
                fold.training, stored_predictions.read([fold.pivot])
            )
            return (
                fold.pivot,
                *metrics,
                f"logistic regression, L2 penalty {best_penalties[fold.pivot]:g}",
            )

        return create_literal_df(
            lake.spark,
            map_concurrently(lake.spark, evaluate_fold, folds),
            _RESULTS_SCHEMA,
        )


def _build_training_tables(
    events: Events, test_periods: Sequence[Periods]
) -> DataFrame:
    """Union the weighted feature rows of all training and test weeks, tagged with ``pivot_date``."""
    weeks = dict.fromkeys(
        [*test_periods, *(periods.previous() for periods in test_periods)]
    )
    return union_all(
        build_weighted_features(events, week).withColumn(
            "pivot_date", F.lit(week.pivot)
        )
        for week in weeks
    )


def _aggregate_inputs(features: DataFrame) -> DataFrame:
    """Aggregate by the columns needed for fitting and validation, which greatly reduces the row count."""
    is_held_out = F.datediff("pivot_date", "day") <= VALIDATION_DAYS
    flagged = features.withColumn("is_held_out", is_held_out)
    return count_copies(
        flagged, "pivot_date", "is_held_out", *MODEL_INPUTS, LABEL_COLUMN
    )


def _filter_by_pivot(rows: DataFrame, periods: Periods) -> DataFrame:
    return rows.where(F.col("pivot_date") == periods.pivot)


@dataclass(frozen=True)
class _Fold:
    """One pivot's ``test`` rows and the previous week's ``training`` inputs."""

    pivot: date
    training: DataFrame
    test: DataFrame

    def validation_loss(self, penalty: float) -> float | None:
        """Fit on the start of the training week and return the mean holdout log loss, or None with no holdout rows."""
        is_held_out = F.col("is_held_out")
        scored = score_taps(
            fit_tap_model(self.training.where(~is_held_out), penalty),
            self.training.where(is_held_out),
        )
        mean_loss = safe_divide(
            weighted_sum(row_log_loss(LABEL_COLUMN, TAP_PROBABILITY)),
            weighted_sum(F.lit(1)),
        )
        return scored.agg(mean_loss).first()[0]

    def predictions(self, penalty: float) -> DataFrame:
        """Score the test week with a model fitted on the full training week."""
        return score_taps(fit_tap_model(self.training, penalty), self.test)


def _tune_penalties(
    lake: Lake, folds: Sequence[_Fold], penalties: Sequence[float]
) -> dict[date, float]:
    """Validate every penalty on every fold, record the results, and return each pivot's best penalty."""
    trials = list(product(folds, penalties))
    trial_losses = map_concurrently(
        lake.spark, lambda trial: _Fold.validation_loss(*trial), trials
    )
    losses = {
        (fold.pivot, penalty): loss
        for (fold, penalty), loss in zip(trials, trial_losses)
    }

    def select_penalty(pivot: date) -> float:
        return min(penalties, key=lambda penalty: losses[pivot, penalty] or math.inf)

    audit_rows = [
        (pivot, penalty, loss, penalty == select_penalty(pivot))
        for (pivot, penalty), loss in losses.items()
    ]
    lake.audit("backtest_candidates", "pivot_date").replace_partitions(
        create_literal_df(lake.spark, audit_rows, _CANDIDATES_SCHEMA)
    )
    return {fold.pivot: select_penalty(fold.pivot) for fold in folds}


def _compute_test_metrics(train_df: DataFrame, predictions: DataFrame) -> tuple:
    """Return the train and test row counts, test tap count, baseline log loss, and model log loss and AUC."""
    n_train, n_train_tapped = train_df.agg(
        weighted_sum(F.lit(1)), weighted_sum(F.col(LABEL_COLUMN))
    ).first()
    metrics = measure(predictions, LABEL_COLUMN, TAP_PROBABILITY)
    if metrics.auc is None or not 0 < n_train_tapped < n_train:
        return n_train, metrics.n_rows, metrics.n_positive, None, None, None
    train_rate = n_train_tapped / n_train
    test_rate = metrics.n_positive / metrics.n_rows
    baseline_loss = -test_rate * math.log(train_rate) - (1 - test_rate) * math.log1p(
        -train_rate
    )
    return (
        n_train,
        metrics.n_rows,
        metrics.n_positive,
        baseline_loss,
        metrics.log_loss,
        metrics.auc,
    )
