"""Tap prediction from the offer, the slot and the four history columns."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from slotwise.models.logistic import (
    DEFAULT_PENALTY,
    FeatureSpec,
    fit_logistic,
    log1p_sql,
    smoothed_log_rate_sql,
    with_probability,
)
from slotwise.operators.copies import count_copies
from slotwise.schemas import HISTORY_COLUMNS, LABEL_COLUMN
from slotwise.storage.files import FileSystem
from slotwise.storage.lake import Lake
from slotwise.storage.scratch import stashed

TAP_PROBABILITY = "tap_probability"
MODEL_INPUTS = ["value_prop", "position", *HISTORY_COLUMNS]

# The historical tap rate and the quadratic terms let a linear model distinguish bots, which tap
# everything, from shared ids, which have many prints and no taps.
_FEATURE_SPEC = FeatureSpec(
    numbers={
        **{name: log1p_sql(name) for name in HISTORY_COLUMNS},
        "tap_rate": smoothed_log_rate_sql(
            "q_taps_past", "q_prints_past", prior_weight=4
        ),
        "prints_squared": f"pow({log1p_sql('q_prints_past')}, 2)",
        "taps_squared": f"pow({log1p_sql('q_taps_past')}, 2)",
        "prints_by_taps": f"{log1p_sql('q_prints_past')} * {log1p_sql('q_taps_past')}",
    },
    categories={"offer": "value_prop", "slot": "position"},
)


def fit_tap_model(
    training_df: DataFrame, penalty: float = DEFAULT_PENALTY
) -> PipelineModel:
    """Fit on a plain or counted training table. Rows with equal inputs are merged into one weighted row first."""
    with stashed(count_copies(training_df, *MODEL_INPUTS, LABEL_COLUMN)) as weighted_df:
        return fit_logistic(weighted_df, LABEL_COLUMN, _FEATURE_SPEC, penalty)


def score_taps(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``tap_probability`` to a DataFrame containing the model's input columns."""
    return with_probability(model, df, TAP_PROBABILITY)


def store_tap_model(lake: Lake, model: PipelineModel) -> None:
    """Save the model and its preprocessing stages as the environment's next version.

    The version is committed only after the save completes. Scoring keeps using the previous
    version while the save is in progress or if it is interrupted.
    """
    model_dir = lake.path("product", "tap_model")
    model_id = uuid.uuid4().hex
    fs = FileSystem(lake.spark, model_dir)
    model.save(f"{model_dir}/{model_id}")
    fs.create_text(
        f"{model_dir}/_versions/{_get_latest_version(fs, model_dir) + 1}", model_id
    )


def load_tap_model(lake: Lake) -> PipelineModel:
    """Load the latest model saved to the environment by :func:`store_tap_model`."""
    model_dir = lake.path("product", "tap_model")
    fs = FileSystem(lake.spark, model_dir)
    version = _get_latest_version(fs, model_dir)
    if not version:
        raise FileNotFoundError(f"there is no model at {model_dir}")
    model_id = fs.read_text(f"{model_dir}/_versions/{version}")
    return PipelineModel.load(f"{model_dir}/{model_id}")


def _get_latest_version(fs: FileSystem, model_dir: str) -> int:
    return max(
        (int(name) for name in fs.names_in(f"{model_dir}/_versions") if name.isdigit()),
        default=0,
    )
