"""Logistic regression and evaluation metrics shared by the tap and payment models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.operators.copies import COPY_COUNT_COLUMN, get_row_weight, weighted_sum
from slotwise.operators.literals import create_literal_df
from slotwise.operators.unions import union_all

MAX_STEPS = 500
MIN_PROBABILITY = 1e-6
DEFAULT_PENALTY = 30.0


@dataclass(frozen=True)
class FeatureSpec:
    """Features defined as named SQL expressions and stored with the model. Numeric features must not be null.

    Each numeric feature gets a coefficient, as does each categorical level seen in training, including
    null. Unseen levels do not contribute to the prediction.
    """

    numbers: Mapping[str, str]
    categories: Mapping[str, str]

    @property
    def levels(self) -> str:
        """SQL for the array of a row's categorical values, each prefixed with its feature name."""
        level_exprs = (
            f"'{name}' || coalesce('=' || {sql}, ' is null')"
            for name, sql in self.categories.items()
        )
        return f"array({', '.join(level_exprs)})"

    def preparation(self, levels: Sequence[str]) -> list:
        """Build the pipeline stages that assemble the ``features`` vector."""
        numeric_exprs = {f"_in_{name}": sql for name, sql in self.numbers.items()}
        select_list = ", ".join(
            f"{sql} AS {name}"
            for name, sql in {**numeric_exprs, "_levels": self.levels}.items()
        )
        return [
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            CountVectorizerModel.from_vocabulary(
                sorted(levels), inputCol="_levels", outputCol="_categories"
            ),
            VectorAssembler(
                inputCols=[*numeric_exprs, "_categories"], outputCol="features"
            ),
        ]


def log1p_sql(column: str) -> str:
    """Return SQL for ``ln(1 + value)``, treating negative and null values as 0."""
    return f"log1p(greatest({column}, 0))"


def smoothed_log_rate_sql(
    part: str, total: str, prior_weight: float, prior_rate: float = 0.1
) -> str:
    """Return SQL for the log of a rate, smoothed towards ``prior_rate`` when counts are low."""
    return f"ln((coalesce({part}, 0) + {prior_weight * prior_rate}D) / (coalesce({total}, 0) + {prior_weight}D))"


def fit_logistic(
    weighted_df: DataFrame,
    label_col: str,
    spec: FeatureSpec,
    penalty: float = DEFAULT_PENALTY,
) -> PipelineModel:
    """Fit a logistic regression on count-weighted rows. Stash the input first, as it is read twice.

    ``penalty`` is the precision of a normal prior on each standardised coefficient, so its effect shrinks
    as the data grow. One row with null features is added per class (Laplace smoothing), so even
    an empty or single-class week gives a usable model. Raises ``ArithmeticError`` if the fit does not converge.
    """
    pseudo_rows = create_literal_df(
        weighted_df.sparkSession,
        [(0, 1), (1, 1)],
        f"{label_col} long, {COPY_COUNT_COLUMN} long",
    )
    train_df = union_all([weighted_df, pseudo_rows])
    level_counts = dict(
        train_df.select(F.explode(F.expr(spec.levels)), COPY_COUNT_COLUMN)
        .groupBy("col")
        .agg(F.sum(COPY_COUNT_COLUMN))
        .collect()
    )
    n_rows = sum(level_counts.values()) / len(spec.categories)
    feature_stages = spec.preparation(list(level_counts))
    estimator = LogisticRegression(
        labelCol=label_col, weightCol=COPY_COUNT_COLUMN, maxIter=MAX_STEPS, tol=1e-4
    )
    model = estimator.setRegParam(penalty / n_rows).fit(
        PipelineModel(feature_stages).transform(train_df)
    )
    if model.summary.totalIterations >= MAX_STEPS:
        raise ArithmeticError(f"no convergence in {MAX_STEPS} steps")
    return PipelineModel([*feature_stages, model])


def with_probability(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    """Add the predicted probability of label 1, clipped to lie strictly between 0 and 1."""
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.least(
        F.greatest(probability, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)
    )
    return model.transform(rows).select(*rows.columns, clipped.alias(name))


class PredictionMetrics(NamedTuple):
    """Binary classification metrics. ``log_loss`` and ``auc`` are None unless both classes are present."""

    n_rows: int
    n_positive: int
    log_loss: float | None
    auc: float | None


def row_log_loss(label_col: str, probability_col: str) -> Column:
    """Return the negative natural log of the probability assigned to the true label."""
    return -F.log(
        F.when(F.col(label_col) == 1, F.col(probability_col)).otherwise(
            1 - F.col(probability_col)
        )
    )


def measure(
    scored: DataFrame, label_col: str, probability_col: str
) -> PredictionMetrics:
    """Compute the exact mean log loss and ROC AUC of unweighted or count-weighted rows. Reads the input twice."""
    weighted_df = scored.select(
        label_col, probability_col, get_row_weight(scored).alias(COPY_COUNT_COLUMN)
    )
    sums = [
        weighted_sum(value)
        for value in (
            F.lit(1),
            F.col(label_col),
            row_log_loss(label_col, probability_col),
        )
    ]
    n_rows, n_positive, total_loss = weighted_df.agg(*sums).first()
    if not 0 < n_positive < n_rows:
        return PredictionMetrics(n_rows, n_positive, None, None)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=probability_col,
        labelCol=label_col,
        weightCol=COPY_COUNT_COLUMN,
        numBins=0,
    )
    return PredictionMetrics(
        n_rows, n_positive, total_loss / n_rows, evaluator.evaluate(weighted_df)
    )
