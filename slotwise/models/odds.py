"""Interpretable baseline model: tap odds ratios for each history feature and slot."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions.numbers import log_scale
from slotwise.models.newton import minimise
from slotwise.operators.copies import COPY_COUNT_COLUMN, count_copies, weighted_sum
from slotwise.operators.literals import create_literal_df
from slotwise.schemas import HISTORY_COLUMNS, LABEL_COLUMN
from slotwise.storage.scratch import stashed


def odds_ratios(
    training_df: DataFrame,
    positions: Sequence[int] = (1, 2, 3),
    l2_penalty: float = 0.0005,
) -> DataFrame:
    """Fit a logistic regression on taps and return the odds ratio of each term.

    History features are encoded as ``ln(1 + value)`` and ``positions`` as 0/1 indicators, without
    standardisation. The weights minimise the mean log loss plus ``l2_penalty`` times their sum of
    squares, excluding the intercept. The result is empty unless both classes are present.

    Uses Newton's method because the weights themselves are the output. MLlib's solver stops when
    the loss plateaus, which leaves their seventh digit dependent on row order.
    """
    terms = {
        "intercept": F.lit(1.0),
        **{name: log_scale(name) for name in HISTORY_COLUMNS},
    }
    terms |= {
        f"position_{slot}": F.col("position").eqNullSafe(slot).cast("double")
        for slot in positions
    }
    odds_ratio_rows = []
    with stashed(
        count_copies(training_df.withColumns(terms), *terms, LABEL_COLUMN)
    ) as rows:
        n_rows, n_tapped = rows.agg(
            weighted_sum(F.lit(1)), weighted_sum(F.col(LABEL_COLUMN))
        ).first()
        if 0 < n_tapped < n_rows:
            initial_weights = np.array(
                [math.log(n_tapped / (n_rows - n_tapped))] + [0.0] * (len(terms) - 1)
            )
            weights = minimise(
                partial(_compute_penalised_loss, rows, list(terms), l2_penalty),
                start=initial_weights,
            )
            odds_ratio_rows = list(zip(terms, np.exp(weights).tolist()))
    return create_literal_df(
        training_df.sparkSession, odds_ratio_rows, "term string, odds_ratio double"
    )


def _compute_penalised_loss(
    rows: DataFrame, terms: Sequence[str], l2_penalty: float, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the penalised loss, gradient and Hessian at ``weights`` in one aggregation over the weighted rows."""
    log_odds_sql = " + ".join(
        f"weights[{index}] * {term}" for index, term in enumerate(terms)
    )
    scored_df = rows.withColumn("weights", F.lit(weights)).withColumn(
        "log_odds", F.expr(log_odds_sql)
    )
    scored_df = scored_df.withColumn("chance", F.expr("1 / (1 + exp(-log_odds))"))
    loss_sql = f"greatest(log_odds, 0) + log1p(exp(-abs(log_odds))) - {LABEL_COLUMN} * log_odds"
    gradient_exprs = [f"(chance - {LABEL_COLUMN}) * {term}" for term in terms]
    upper_indices = np.triu_indices(len(terms))
    hessian_exprs = [
        f"chance * (1 - chance) * {terms[row]} * {terms[column]}"
        for row, column in zip(*upper_indices)
    ]
    mean_exprs = [
        f"sum({COPY_COUNT_COLUMN} * ({expr})) / sum({COPY_COUNT_COLUMN})"
        for expr in (loss_sql, *gradient_exprs, *hessian_exprs)
    ]
    loss, *derivatives = scored_df.selectExpr(*mean_exprs).first()

    gradient = np.array(derivatives[: len(terms)])
    hessian = np.zeros((len(terms), len(terms)))
    hessian[upper_indices] = hessian.T[upper_indices] = derivatives[len(terms) :]
    penalties = np.array([0.0] + [l2_penalty] * (len(terms) - 1))
    return (
        loss + penalties @ weights**2,
        gradient + 2 * penalties * weights,
        hessian + np.diag(2 * penalties),
    )
