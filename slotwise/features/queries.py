"""Ready-made queries: each step of the training table on its own, and the table's variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.dataset import PERIODS, PIVOT, Dataset
from slotwise.events import flatten_events, flatten_pays
from slotwise.features.history import (
    HistoryFeatures,
    join_history,
    count_history_events,
)
from slotwise.features.rolling import (
    build_multi_window_features,
    recency_features,
    rolling_features,
)
from slotwise.features.training import build_features, aggregate_impressions, label
from slotwise.functions.dates import subtract_weeks
from slotwise.operators.copies import count_copies, repeat_rows
from slotwise.schemas import (
    IMPRESSION_KEYS,
    LABEL_COLUMN,
    USER_OFFER_KEYS,
    PAYS,
    PRINTS,
    SLOT_KEYS,
)


def flat_prints(spark: SparkSession, folder: str) -> DataFrame:
    """Return all prints with offer and slot as top-level columns."""
    return flatten_events(Dataset(spark, folder).table(PRINTS)).select(*IMPRESSION_KEYS)


def flat_pays(spark: SparkSession, folder: str) -> DataFrame:
    """Return all payments with column names aligned to the other sources."""
    return flatten_pays(Dataset(spark, folder).table(PAYS)).select(
        *USER_OFFER_KEYS, "day", "total"
    )


def lookback_prints(spark: SparkSession, folder: str) -> DataFrame:
    """Return prints from the four weeks before the pivot date."""
    return flat_prints(spark, folder).where(PERIODS.in_lookback())


def label_week_prints(spark: SparkSession, folder: str) -> DataFrame:
    """Return prints from the week before the pivot date, which become training rows."""
    return flat_prints(spark, folder).where(PERIODS.in_label())


def history_prints(spark: SparkSession, folder: str) -> DataFrame:
    """Return prints from the three weeks before the label week."""
    return flat_prints(spark, folder).where(PERIODS.in_history())


def period_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all prints with label and history period start dates, using each print's day as the pivot date."""
    start_dates = {
        "label_start": subtract_weeks(F.col("day"), 1),
        "history_start": subtract_weeks(F.col("day"), 4),
    }
    return flat_prints(spark, folder).withColumns(start_dates)


def labelled_prints(spark: SparkSession, folder: str) -> DataFrame:
    """Return label-week prints, with one row labelled 1 per matching tap or one row labelled 0 if unmatched."""
    return repeat_rows(
        label(
            aggregate_impressions(
                Dataset(spark, folder).events().where(PERIODS.in_label())
            )
        )
    )


def prints_with_tap_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return label-week prints left-joined to their taps. ``tap_day`` is null for unmatched prints."""
    return labelled_prints(spark, folder).select(
        *IMPRESSION_KEYS,
        F.when(F.col(LABEL_COLUMN) == 1, F.col("day")).alias("tap_day")
    )


def print_history(spark: SparkSession, folder: str) -> DataFrame:
    """Count prints in the history period per user, offer and slot. Null keys form their own groups."""
    return count_history_events(
        Dataset(spark, folder).events().prints, PERIODS, "q_prints_past"
    )


def tap_history(spark: SparkSession, folder: str) -> DataFrame:
    """Count taps in the history period per user, offer and slot. Null keys form their own groups."""
    return count_history_events(
        Dataset(spark, folder).events().taps, PERIODS, "q_taps_past"
    )


def payment_count_history(spark: SparkSession, folder: str) -> DataFrame:
    """Count payments in the history period per user and offer, including each once per same-day tap."""
    return HistoryFeatures.of(Dataset(spark, folder).events(), PERIODS).payments.select(
        *USER_OFFER_KEYS, "q_pays_past"
    )


def payment_amount_history(spark: SparkSession, folder: str) -> DataFrame:
    """Sum payment amounts in the history period per user and offer, including each once per same-day tap."""
    return HistoryFeatures.of(Dataset(spark, folder).events(), PERIODS).payments.select(
        *USER_OFFER_KEYS, "sum_pays_past"
    )


def prints_with_print_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return label-week prints with their print history, null if unmatched."""
    return repeat_rows(
        join_history(
            count_copies(label_week_prints(spark, folder)),
            print_history(spark, folder),
            SLOT_KEYS,
        )
    )


def prints_with_tap_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return label-week prints with their tap history, null if unmatched."""
    return repeat_rows(
        join_history(
            count_copies(label_week_prints(spark, folder)),
            tap_history(spark, folder),
            SLOT_KEYS,
        )
    )


def prints_with_payment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return label-week prints with their payment history, which is the same for every slot and null if unmatched."""
    payments = HistoryFeatures.of(Dataset(spark, folder).events(), PERIODS).payments
    return repeat_rows(
        join_history(
            count_copies(label_week_prints(spark, folder)), payments, USER_OFFER_KEYS
        )
    )


def prints_with_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return label-week prints with all four history columns, defaulting to 0."""
    history = HistoryFeatures.of(Dataset(spark, folder).events(), PERIODS)
    return repeat_rows(
        history.attach_to(count_copies(label_week_prints(spark, folder)))
    )


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The training table as one lazy plan, stored nowhere."""
    return build_features(Dataset(spark, folder).events(), PERIODS)


def features_without_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """The training table with one row per print and each payment counted once."""
    return build_features(Dataset(spark, folder).events(), PERIODS, fan_out=False)


def features_rolling_history(spark: SparkSession, folder: str) -> DataFrame:
    """Label all prints with a non-null day and add history features from the preceding three weeks."""
    return rolling_features(Dataset(spark, folder).events())


def multi_window_history(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate activity per user and offer over the one, two and four weeks before the pivot date."""
    return build_multi_window_features(Dataset(spark, folder).events(), PIVOT)


def impression_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Return all prints with the days since the user last saw, tapped and paid for the offer."""
    return recency_features(Dataset(spark, folder).events())
