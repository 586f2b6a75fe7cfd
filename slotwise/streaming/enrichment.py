"""Enrich streaming prints with stored history features and score them with the saved model."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from slotwise.events import Events
from slotwise.features.history import HistoryFeatures
from slotwise.models.tap_model import load_tap_model, score_taps
from slotwise.operators.copies import count_copies, repeat_rows
from slotwise.operators.literals import create_empty_df
from slotwise.periods import Periods
from slotwise.schemas import IMPRESSION_KEYS
from slotwise.session import map_concurrently
from slotwise.storage.lake import Lake
from slotwise.storage.table import Table
from slotwise.streaming.runner import Flow, batch_name, run_available_now


def store_history(lake: Lake, events: Events, periods: Periods) -> None:
    """Write a pivot date's history features unless they already exist, so all its prints get the same values."""
    history = HistoryFeatures.of(events, periods)
    features_by_table = dict(
        zip(_get_history_tables(lake, periods), (history.slots, history.payments))
    )
    missing_tables = [table for table in features_by_table if not table.exists()]
    map_concurrently(
        lake.spark,
        lambda table: table.replace(features_by_table[table]),
        missing_tables,
    )


def load_history(lake: Lake, periods: Periods) -> HistoryFeatures:
    """Load the history features that :func:`store_history` wrote for the pivot date."""
    return HistoryFeatures(
        *(table.read() for table in _get_history_tables(lake, periods))
    )


def enrich_impressions(lake: Lake, streams: Events, periods: Periods) -> DataFrame:
    """Append each incoming print in the label period, including late arrivals, with the four history features."""
    return _transform_distinct_prints(
        lake,
        streams,
        periods,
        "enriched_impressions",
        load_history(lake, periods).attach_to,
    )


def score_impressions(lake: Lake, streams: Events, periods: Periods) -> DataFrame:
    """Enrich prints as in :func:`enrich_impressions` and add ``tap_probability`` from the lake's saved tap model."""
    history = load_history(lake, periods)
    model = load_tap_model(lake)
    return _transform_distinct_prints(
        lake,
        streams,
        periods,
        "scored_impressions",
        lambda df: score_taps(model, history.attach_to(df)),
    )


def _transform_distinct_prints(
    lake: Lake,
    streams: Events,
    periods: Periods,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to counted distinct prints, so duplicates are joined and scored once and cause no skew."""
    prints = streams.prints.where(periods.in_label()).select(*IMPRESSION_KEYS)
    name = _add_pivot_suffix(name, periods)

    def transform_batch(batch_df: DataFrame) -> DataFrame:
        return repeat_rows(transform(count_copies(batch_df)))

    table = lake.product(name)
    table.create(transform_batch(create_empty_df(lake.spark, prints.schema)).schema)
    run_available_now(
        lake,
        Flow(
            name,
            prints,
            lambda batch_df, batch_id: table.append_once(
                batch_name(batch_id), transform_batch(batch_df)
            ),
        ),
    )
    return table.read()


def _get_history_tables(lake: Lake, periods: Periods) -> list[Table]:
    return [
        lake.product(_add_pivot_suffix(name, periods))
        for name in ("slot_history", "payment_history")
    ]


def _add_pivot_suffix(name: str, periods: Periods) -> str:
    return f"{name}_{periods.pivot:%Y%m%d}"
