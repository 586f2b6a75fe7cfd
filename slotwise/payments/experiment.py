"""Analyze the holdout experiment, in which a random sample of users is never shown the carousel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.nulls import all_not_null
from slotwise.functions.numbers import zero_if_null, safe_divide, sum_amount
from slotwise.operators.unions import union_all
from slotwise.schemas import USER_OFFER_KEYS

Z_95 = 1.96
GROUPS = {"carousel": False, "holdout": True}


def estimate_holdout_effects(
    users_df: DataFrame, pays_df: DataFrame, holdout_pays_df: DataFrame
) -> DataFrame:
    """Estimate the carousel's per-user ``effect`` on ``pays``, ``revenue`` and ``payer``, with a 95% ``margin`` of error.

    Returns one row per metric and offer, plus a rollup row per metric with a null offer. ``users_df``
    contains each enrolled ``user_id`` and its ``is_holdout`` flag. Means include non-paying users.
    The result is empty unless both groups have at least two users.
    """
    group_sizes = dict(users_df.groupBy("is_holdout").count().collect())
    all_pays_df = union_all(
        df.where(all_not_null(USER_OFFER_KEYS)).select(
            *USER_OFFER_KEYS, "total", F.lit(is_holdout).alias("is_holdout")
        )
        for df, is_holdout in zip((pays_df, holdout_pays_df), GROUPS.values())
    )
    user_keys = ["user_id", "is_holdout"]
    metrics_df = (
        all_pays_df.groupingSets(
            [[*user_keys, "value_prop"], user_keys], *user_keys, "value_prop"
        )
        .agg(
            F.count("*").alias("pays"),
            sum_amount("total").alias("revenue"),
            F.lit(1).alias("payer"),
        )
        .join(users_df, user_keys, "left_semi")
        .unpivot(
            ["value_prop", "is_holdout"],
            ["pays", "revenue", "payer"],
            "metric",
            "value",
        )
    )

    def estimate_group_mean(is_holdout: bool) -> tuple[Column, Column]:
        """Return the group mean and the variance of that mean. Non-payers have no rows and count as implicit zeros."""
        n_users = group_sizes.get(is_holdout, 0)
        value = F.when(F.col("is_holdout") == is_holdout, F.col("value"))
        n_payers = F.count(value)
        total = zero_if_null(F.sum(value))
        within_sum_sq = zero_if_null(F.var_pop(value)) * n_payers
        between_sum_sq = zero_if_null(
            safe_divide(F.pow(total, 2), n_payers)
        ) * safe_divide(n_users - n_payers, F.lit(n_users))
        return safe_divide(total, F.lit(n_users)), safe_divide(
            within_sum_sq + between_sum_sq, F.lit(n_users * (n_users - 1.0))
        )

    means, variances = zip(*map(estimate_group_mean, GROUPS.values()))
    return (
        metrics_df.groupBy("metric", "value_prop")
        .agg(
            *(
                F.lit(group_sizes.get(is_holdout, 0)).cast("long").alias(f"n_{name}")
                for name, is_holdout in GROUPS.items()
            ),
            *(mean.alias(f"mean_{name}") for name, mean in zip(GROUPS, means)),
            (means[0] - means[1]).alias("effect"),
            (Z_95 * F.sqrt(sum(variances))).alias("margin"),
        )
        .where(F.least("n_carousel", "n_holdout") >= 2)
    )
