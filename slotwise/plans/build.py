"""The daily build of the training table, and the dashboard's tables after it."""

from datetime import date

from pyspark.sql import DataFrame

from slotwise.events import Events
from slotwise.features.training import build_features
from slotwise.periods import Periods, as_date
from slotwise.plans.ingest import ingest
from slotwise.quality.training import validate_training_table
from slotwise.reports.dashboard import filter_totals
from slotwise.sources.deliveries import Deliveries
from slotwise.sources.manifest import Manifest
from slotwise.storage.lake import Lake
from slotwise.storage.table import Table

TRAINING_TABLE = "carousel_features"
CHECKS_TABLE = "carousel_features_checks"
DASHBOARD_TABLE = "dashboard_totals"
_PIVOT_MARKER_PREFIX = "built-for-"


def format_pivot_marker(pivot: date | str) -> str:
    """Return the marker name that records which pivot date a table was built for."""
    return f"{_PIVOT_MARKER_PREFIX}{pivot}"


def get_build_pivot(table: Table) -> date | None:
    """Return the pivot date a product table was built for, or ``None`` if it has no pivot marker."""
    pivots = [
        marker.removeprefix(_PIVOT_MARKER_PREFIX)
        for marker in table.applied()
        if marker.startswith(_PIVOT_MARKER_PREFIX)
    ]
    return as_date(pivots[0]) if pivots else None


def build_training_table(
    lake: Lake, pivot: date | str, events: Events | None = None
) -> DataFrame:
    """Build the training table for ``pivot``, replace the environment's with it and return the stored rows.

    The events come from the lake's raw tables unless others are given.
    """
    periods = Periods(pivot)
    return lake.publish(
        TRAINING_TABLE,
        build_features(events or Events.from_lake(lake), periods),
        format_pivot_marker(pivot),
    )


def build_and_publish_training_table(
    lake: Lake, pivot: date | str, events: Events | None = None
) -> bool:
    """Build the training table out of sight, check it, and return whether it was published.

    It is published if it has rows and breaks no blocking rule; otherwise the earlier table stays.
    Either way the results of the checks replace the audit table ``carousel_features_checks``.
    """
    periods = Periods(pivot)
    checks_table = lake.audit(CHECKS_TABLE)

    def run_quality_checks(staged_df: DataFrame) -> bool:
        checks_table.replace(validate_training_table(staged_df, periods))
        return all(
            rule.n_rows and not (rule.is_blocking and rule.n_failed)
            for rule in checks_table.read().collect()
        )

    features_df = build_features(events or Events.from_lake(lake), periods)
    return lake.product(TRAINING_TABLE).replace(
        features_df, run_quality_checks, change=format_pivot_marker(pivot)
    )


def ingest_and_build(
    lake: Lake, deliveries: Deliveries, manifest: Manifest, pivot: date | str
) -> DataFrame:
    """Load the delivered files and, once every load has ended, build the training table from the raw tables.

    Refused files are reported and do not hold up the build. After a stop, call this again: the
    loads that had finished are skipped and the others start over.
    """
    periods = Periods(pivot)
    ingest(lake, deliveries, manifest)
    return build_training_table(lake, periods.pivot)


def refresh_dashboard(lake: Lake, training_df: DataFrame | None = None) -> DataFrame:
    """Replace the dashboard's totals by those of ``training``, by default the stored training table."""
    if training_df is None:
        training_df = lake.product(TRAINING_TABLE).sized().read()
    return lake.publish(DASHBOARD_TABLE, filter_totals(training_df))
