"""How the history features of a training table, plain or counted, are spread and relate to the label."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.numbers import power_of_two_bucket, safe_divide, sum_if
from slotwise.operators.copies import get_row_weight
from slotwise.operators.ranks import with_cumulative_weight
from slotwise.operators.unions import union_all
from slotwise.schemas import AMOUNT_SUM_TYPE, HISTORY_COLUMNS, LABEL_COLUMN
from slotwise.storage.scratch import stash

PERCENTILES = (50, 90, 99)


def _unpivot_features(training: DataFrame) -> DataFrame:
    """Unpivot to one row per training row and ``feature``, with its ``value`` and weighted row and tap counts."""
    weight = get_row_weight(training)
    feature_columns = [
        F.col(name).cast(AMOUNT_SUM_TYPE).alias(name) for name in HISTORY_COLUMNS
    ]
    weighted = training.select(
        weight.alias("n_rows"),
        (weight * F.col(LABEL_COLUMN)).alias("n_tapped"),
        *feature_columns,
    )
    return weighted.unpivot(["n_rows", "n_tapped"], HISTORY_COLUMNS, "feature", "value")


def _build_histogram(training: DataFrame, bucket_expr: Column) -> DataFrame:
    grouped = _unpivot_features(training).groupBy("feature", bucket_expr)
    return grouped.agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_tapped").alias("n_tapped")
    )


def _build_band_histogram(training: DataFrame) -> DataFrame:
    return _build_histogram(training, power_of_two_bucket(F.col("value")).alias("band"))


def tap_rate_by_band(training: DataFrame) -> DataFrame:
    """Compute the tap rate per feature and power-of-two band, and its ``lift`` over the overall tap rate."""
    feature_window = Window.partitionBy("feature")
    base_rate = safe_divide(
        F.sum("n_tapped").over(feature_window), F.sum("n_rows").over(feature_window)
    )
    tap_rate = safe_divide("n_tapped", "n_rows")
    return _build_band_histogram(training).withColumns(
        {"tap_rate": tap_rate, "lift": safe_divide(tap_rate, base_rate)}
    )


def stability(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each feature's population stability index between two training tables, over power-of-two bands.

    Every band gets one extra row in each table, so that a band missing from one stays finite.
    """
    histograms = union_all(
        [
            _build_band_histogram(old).withColumn("is_new", F.lit(False)),
            _build_band_histogram(new).withColumn("is_new", F.lit(True)),
        ]
    )
    band_counts = histograms.groupBy("feature", "band").agg(
        sum_if(~F.col("is_new"), F.col("n_rows")).alias("old"),
        sum_if(F.col("is_new"), F.col("n_rows")).alias("new"),
    )
    feature_window = Window.partitionBy("feature")
    old_share, new_share = (
        (F.col(name) + 1) / F.sum(F.col(name) + 1).over(feature_window)
        for name in ("old", "new")
    )
    return (
        band_counts.withColumn(
            "shift", (new_share - old_share) * F.log(new_share / old_share)
        )
        .groupBy("feature")
        .agg(
            F.sum("old").alias("n_old"),
            F.sum("new").alias("n_new"),
            F.count("*").alias("n_bands"),
            F.sum("shift").alias("stability_index"),
        )
    )


def describe_features(training: DataFrame) -> DataFrame:
    """Compute each feature's summary statistics, exact percentiles and correlation with the label.

    All statistics are derived from one value histogram. Deviations from the mean are computed in a second
    pass to avoid the catastrophic cancellation caused by subtracting two large sums of squares.
    """
    histogram = stash(_build_histogram(training, F.col("value")))
    row_count = F.col("n_rows")
    tap_count = F.col("n_tapped")
    value = F.col("value").cast("double")
    means = histogram.groupBy("feature").agg(
        safe_divide(F.sum(value * row_count), F.sum(row_count)).alias("mean")
    )
    ranked = with_cumulative_weight(histogram, ["feature"], "value", "n_rows").join(
        F.broadcast(means), "feature"
    )

    deviation = value - F.col("mean")
    n = F.sum(row_count).cast("double")
    n_tapped = F.sum(tap_count).cast("double")
    sum_squares = F.when(
        F.min("value") < F.max("value"), F.sum(row_count * deviation * deviation)
    ).otherwise(0.0)
    label_sum_squares = n_tapped * (n - n_tapped) / n

    def compute_percentile(percent: int) -> Column:
        reaches_percentile = 100 * (
            F.col("weight_below") + row_count
        ) >= percent * F.col("weight_total")
        return F.min(F.when(reaches_percentile, value)).alias(f"p{percent}")

    return ranked.groupBy("feature").agg(
        F.max("mean").alias("mean_value"),
        F.sqrt(safe_divide(sum_squares, n - 1)).alias("std_dev"),
        safe_divide(sum_if(value == 0, row_count), n).alias("zero_share"),
        F.min(value).alias("min_value"),
        *map(compute_percentile, PERCENTILES),
        F.max(value).alias("max_value"),
        safe_divide(
            F.sum(tap_count * deviation), F.sqrt(sum_squares * label_sum_squares)
        ).alias("label_correlation"),
    )
