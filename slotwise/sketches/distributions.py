"""Approximate payment quantiles and heavy-hitter users."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.schemas import AMOUNT_TYPE

# A KLL sketch of this size has a normalized rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096
# A frequent-items sketch with m counters has a count error of at most 3.5 / m times the row count.
FREQUENT_ITEMS_ERROR = 3.5


def estimate_amount_quantiles(
    pays: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the count and approximate percentiles of non-null payment amounts per offer.

    The sketch stores integer cents, so every estimate is an amount that occurs in the input.
    """
    cents_per_unit = 10**AMOUNT_TYPE.scale
    cents = (F.col("total") * cents_per_unit).cast("long")
    sketches = (
        pays.where(F.col("total").isNotNull())
        .groupBy("value_prop")
        .agg(
            F.count("*").alias("n_pays"),
            F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("amounts"),
        )
    )

    def estimate_percentile(percentile: int) -> Column:
        quantile_cents = F.kll_sketch_get_quantile_bigint(
            "amounts", F.lit(percentile / 100)
        )
        return (
            (quantile_cents.cast("decimal(20, 0)") / cents_per_unit)
            .cast(AMOUNT_TYPE)
            .alias(f"p{percentile}")
        )

    return sketches.select(
        "value_prop", "n_pays", *map(estimate_percentile, percentiles)
    )


def heavy_users(
    events: Events, upper_share: float = 0.002, lower_share: float = 0.001
) -> DataFrame:
    """Find the heavy-hitter users in each source.

    Users with at least ``upper_share`` of a source's rows are always returned, and users below
    ``lower_share`` never are. The cutoff is the midpoint of the two shares, and the sketch is sized
    so that its error is at most a quarter of the gap between them.
    """
    if not 0 < lower_share < upper_share <= 1:
        raise ValueError("the shares must satisfy 0 < never < surely <= 1")
    top_k = math.ceil(1 / lower_share)
    max_items_tracked = max(
        top_k, math.ceil(4 * FREQUENT_ITEMS_ERROR / (upper_share - lower_share))
    )
    top_users = F.call_function(
        "approx_top_k", F.col("user_id"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        events.log()
        .where(F.col("user_id").isNotNull())
        .groupBy("source")
        .agg(top_users.alias("frequent"), F.count("*").alias("n_source_rows"))
        .select(
            "source",
            F.inline("frequent").alias("user_id", "approx_rows"),
            "n_source_rows",
        )
        .where(
            F.col("approx_rows")
            >= F.col("n_source_rows") * ((upper_share + lower_share) / 2)
        )
    )
