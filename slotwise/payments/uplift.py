"""Estimate the carousel's incremental payments using coarsened exact matching."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.functions.numbers import power_of_two_bucket, safe_divide, sum_if
from slotwise.operators.tally import count_source_rows
from slotwise.periods import Periods
from slotwise.schemas import USER_OFFER_KEYS, PAYS, PRINTS, TAPS
from slotwise.storage.scratch import stash

Z_95 = 1.96

_USER_STRATA_COLUMNS = ["activity_band", "paying_band"]
_OFFER_HISTORY_COLUMNS = ["saw_before", "tapped_before", "paid_before"]


def payment_uplift(events: Events, periods: Periods) -> DataFrame:
    """Estimate each offer's incremental payments in the label period among users shown it in that period.

    Exposed users are more active and would pay more regardless. To reduce this selection bias, they are
    matched to unexposed controls on history-period covariates: overall activity, payment count, and
    whether they saw, tapped or paid for the offer. Users without history and exposed users without a
    matching control are excluded, leaving ``n_matched`` of ``n_shown``.

    ``uplift_per_user`` is ``pays_per_shown`` minus ``pays_per_similar``. ``extra_pays`` is the total uplift,
    with a 95% confidence interval. The estimate is observational and adjusts only for the matched covariates.
    """
    strata_df = _aggregate_strata(_aggregate_user_offers(events, periods))
    n_shown = F.col("n_shown")
    n_control = F.col("n_others")
    is_matched = (n_shown > 0) & (n_control > 0)
    control_mean = safe_divide("others_pays", n_control)
    variance = n_shown * _sample_variance("shown") + n_shown * safe_divide(
        n_shown, n_control
    ) * _sample_variance("others")
    offers_df = strata_df.groupBy("value_prop").agg(
        F.sum(n_shown).alias("n_shown"),
        sum_if(is_matched, n_shown).alias("n_matched"),
        sum_if(is_matched, n_control).alias("n_similar"),
        sum_if(is_matched, F.col("shown_pays")).alias("observed"),
        F.sum(F.when(is_matched, n_shown * control_mean)).alias("expected"),
        F.sum(F.when(is_matched, variance)).alias("variance"),
    )
    uplift = F.col("observed") - F.col("expected")
    margin = Z_95 * F.sqrt("variance")
    return offers_df.where(n_shown > 0).select(
        "value_prop",
        "n_shown",
        "n_matched",
        "n_similar",
        safe_divide("observed", "n_matched").alias("pays_per_shown"),
        safe_divide("expected", "n_matched").alias("pays_per_similar"),
        safe_divide(uplift, "n_matched").alias("uplift_per_user"),
        uplift.alias("extra_pays"),
        (uplift - margin).alias("extra_pays_low"),
        (uplift + margin).alias("extra_pays_high"),
    )


def _aggregate_user_offers(events: Events, periods: Periods) -> DataFrame:
    """Aggregate history-period and label-period activity for each user-offer pair that has events."""
    in_history = periods.in_history()
    in_label = periods.in_label()
    return stash(
        events.log()
        .where(periods.in_lookback() & F.col("user_id").isNotNull())
        .groupBy(*USER_OFFER_KEYS)
        .agg(
            *(
                count_source_rows(source, in_history).alias(f"past_{source}")
                for source in (PRINTS, TAPS, PAYS)
            ),
            (count_source_rows(PRINTS, in_label) > 0).alias("is_shown"),
            count_source_rows(PAYS, in_label).cast("double").alias("pays"),
        )
    )


def _aggregate_strata(user_offers_df: DataFrame) -> DataFrame:
    """Aggregate user counts and payments for the exposed and control groups, per offer and stratum.

    User-offer data is sparse. Users with no row for an offer are controls with no history or payments
    for it, so they are counted by subtraction from the user stratum size instead of being materialized.
    """
    users_df = stash(
        user_offers_df.where(F.greatest("past_prints", "past_taps", "past_pays") > 0)
        .groupBy("user_id")
        .agg(
            power_of_two_bucket(F.sum("past_prints") / 4).alias("activity_band"),
            F.least(power_of_two_bucket(F.sum("past_pays")), F.lit(8)).alias(
                "paying_band"
            ),
        )
    )
    is_shown, pays = F.col("is_shown"), F.col("pays")
    observed_df = (
        user_offers_df.where(F.col("value_prop").isNotNull())
        .join(users_df, "user_id")
        .groupBy(
            "value_prop",
            *_USER_STRATA_COLUMNS,
            (F.col("past_prints") > 0).alias("saw_before"),
            (F.col("past_taps") > 0).alias("tapped_before"),
            (F.col("past_pays") > 0).alias("paid_before"),
        )
        .agg(
            F.count_if(is_shown).alias("n_shown"),
            F.count_if(~is_shown).alias("n_others"),
            sum_if(is_shown, pays).alias("shown_pays"),
            sum_if(is_shown, pays * pays).alias("shown_squares"),
            sum_if(~is_shown, pays).alias("others_pays"),
            sum_if(~is_shown, pays * pays).alias("others_squares"),
        )
    )
    stratum_sizes_df = users_df.groupBy(*_USER_STRATA_COLUMNS).agg(
        F.count("*").alias("n_of_kind")
    )
    n_observed = F.sum(F.col("n_shown") + F.col("n_others")).over(
        Window.partitionBy("value_prop", *_USER_STRATA_COLUMNS)
    )
    n_implicit_controls = F.when(F.greatest(*_OFFER_HISTORY_COLUMNS), 0).otherwise(
        F.col("n_of_kind") - n_observed
    )
    return observed_df.join(stratum_sizes_df, _USER_STRATA_COLUMNS).withColumn(
        "n_others", F.col("n_others") + n_implicit_controls
    )


def _sample_variance(group: str) -> Column:
    """Return the sample variance of payments per user, falling back to the Poisson variance for a single user."""
    n = F.col(f"n_{group}")
    total = F.col(f"{group}_pays")
    return F.coalesce(
        safe_divide(
            F.greatest(
                F.col(f"{group}_squares") - total * safe_divide(total, n), F.lit(0.0)
            ),
            n - 1,
        ),
        total,
    )
