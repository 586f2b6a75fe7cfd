"""Test the exact reports against hand-computed results for a small event log.

With a pivot date of 1 December, the training table is:

    user  offer  slot  day  tapped  prints  taps  pays  amount
    1     A      0     25   1       2       1     1     8.00     (two rows, one per tap)
    2     A      0     25   0       0       0     0     0.00
    2     B      1     26   0       0       0     0     0.00
"""

import math
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from slotwise.dataset import TABLE_SCHEMAS
from slotwise.features import queries as features
from slotwise.payments import queries as payments
from slotwise.quality import queries as quality
from slotwise.reports import queries as reports
from tests.builders import make_arrow_table, make_event, nov, make_payment
from tests.compare import assert_same_rows

TABLES = {
    "prints": [
        make_event(1, "A", 0, nov(17)),
        make_event(1, "A", 0, nov(17), nov(20)),
        make_event(None, "a ", 0, nov(17)),
        make_event(1, "A", 0, nov(25)),
        make_event(2, "A", 0, nov(25)),
        make_event(2, "B", 1, nov(26)),
        *[make_event(9, None, None, None)] * 61,
    ],
    "taps": [
        make_event(1, "A", 0, nov(17)),
        *[make_event(1, "A", 0, nov(25))] * 2,
        make_event(2, "A", 3, nov(25)),
        make_event(2, "B", 1, nov(27)),
    ],
    "pays": [
        make_payment(1, "A", "8", nov(17)),
        make_payment(1, "A", "4", nov(27)),
        make_payment(2, "B", "5", nov(26)),
        make_payment(3, "A", "4", None),
    ],
    "tap_reloads": [
        make_event(1, "A", 0, nov(25), nov(33)),
        make_event(5, "A", 0, nov(25), nov(33)),
    ],
    "experiment_users": [(1, False), (2, False), (6, True), (7, True)],
    "holdout_pays": [
        make_payment(6, "A", "2", nov(3)),
        make_payment(1, "A", "100", nov(3)),
    ],
}

# Maps each query to a filter condition and the rows expected after applying it.
EXPECTED_RESULTS = {
    features.print_history: ("true", [(1, "A", 0, 2), (None, "a ", 0, 1)]),
    quality.source_readiness: (
        "day = '2020-11-26'",
        [
            ("prints", nov(26), 1, True),
            ("taps", nov(26), 0, False),
            ("pays", nov(26), 1, True),
        ],
    ),
    quality.daily_volume_anomalies: (
        "source = 'taps' AND day IN ('2020-11-25', '2020-11-26')",
        [("taps", nov(25), 3, 0.0, "high"), ("taps", nov(26), 0, 0.0, "normal")],
    ),
    quality.late_arrival_report: (
        "source = 'prints'",
        [("prints", 1, 5, 5 / 6), ("prints", 3, 1, 1.0)],
    ),
    quality.raw_table_profile: (
        "column_name = 'total'",
        [("pays", "total", 4, 0, 3, "4.00", "8.00", "4.00", 2)],
    ),
    quality.offer_spelling_variants: (
        "true",
        [("A", "a", "A", 11), ("a ", "a", "A", 1)],
    ),
    quality.repeated_rows_report: ("n_resent > 0", [("prints", nov(17), 3, 2, 1, 2)]),
    quality.reload_differences: (
        "user_id <> 5",
        [
            (1, "A", 0, nov(25), 2, 1, "recounted"),
            (2, "A", 3, nov(25), 1, 0, "removed"),
        ],
    ),
    quality.orphan_taps: (
        "true",
        [(2, "A", 3, nov(25), "other_position"), (2, "B", 1, nov(27), "day_before")],
    ),
    quality.abnormal_users: ("true", [(9, 61, 0, True, False)]),
    quality.join_fanout_audit: (
        "true",
        [("A", 2, 3, 1, 1, 8, 8), ("B", 1, 1, 0, 0, 0, 0)],
    ),
    reports.feature_summary: (
        "true",
        [("A", 0, 3, 2, 2, 2 / 3), ("B", 1, 1, 1, 0, 0.0)],
    ),
    reports.dashboard_totals: (
        "n_rows = 4",
        [(True, True, True, None, None, None, 4, 2, 2, 0.5)],
    ),
    reports.tap_rate_by_history: ("band = 8", [("sum_pays_past", 8, 2, 2, 1.0, 2.0)]),
    reports.feature_statistics: (
        "feature = 'q_prints_past'",
        [("q_prints_past", 1.0, math.sqrt(4 / 3), 0.5, 0.0, 0.0, 2.0, 2.0, 2.0, 1.0)],
    ),
    reports.feature_drift: (
        "feature = 'q_taps_past'",
        [("q_taps_past", 3, 4, 2, 0.3 * math.log(4))],
    ),
    reports.offer_funnel: (
        "value_prop = 'A'",
        [(nov(17), "A", 1, 1, 1, 8), (nov(25), "A", 2, 2, 0, 0)],
    ),
    reports.offer_weekly_trend: (
        "week_start = '2020-11-23'",
        [(nov(23), "A", 2, 3, 1.5, 0.5, 1), (nov(23), "B", 1, 1, 1.0, None, 2)],
    ),
    reports.exposure_fatigue: (
        "true",
        [("A", 1, 2, 2, 1.0), ("A", 2, 1, 1, 1.0), ("B", 1, 1, 0, 0.0)],
    ),
    reports.offer_affinity: ("true", [("A", "B", 2, 1, 1, 1.0)]),
    reports.rolling_active_users: (
        "day = '2020-11-27'",
        [("taps", nov(27), 1, 2, 2), ("pays", nov(27), 1, 2, 2)],
    ),
    reports.weekly_retention: (
        "cohort_week = '2020-11-16'",
        [(nov(16), week, 1, 1, 1, 1.0) for week in (0, 1)],
    ),
    payments.attribute_payments: ("true", [(1, "A", nov(17), 0, 8)]),
    payments.attributed_revenue: (
        "revenue > 4",
        [(nov(17), "A", "tapped", 1, 1, 8), (nov(26), "B", "shown", 1, 1, 5)],
    ),
    payments.last_tap_attribution: (
        "pay_date > '2020-11-17'",
        [(1, "A", nov(27), 4, nov(25), 0, 2), (2, "B", nov(26), 5, None, None, None)],
    ),
    payments.shared_tap_attribution: ("true", [("A", 0, 2.0, 12.0)]),
    payments.time_to_first_payment: ("true", [("A", 0, 2, 1, 0.5)]),
    payments.top_payers_per_offer: (
        "value_prop = 'A'",
        [("A", 1, 1, 2, 12, 0.75), ("A", 2, 3, 1, 4, 0.25)],
    ),
    payments.payer_value_scores: (
        "true",
        [(1, 4, 2, Decimal(12), 3, 3, 3), (2, 5, 1, Decimal(5), 1, 1, 1)],
    ),
    payments.holdout_experiment_report: (
        "metric = 'revenue' AND value_prop = 'A'",
        [("revenue", "A", 2, 2, 6.0, 1.0, 5.0, 1.96 * math.sqrt(72 / 2 + 2 / 2))],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_results(spark, folder, query):
    condition, expected = EXPECTED_RESULTS[query]
    assert_same_rows(query(spark, folder).where(condition), expected)


def test_tap_history_does_not_read_prints(spark, folder):
    assert [
        file.rpartition("/")[2]
        for file in features.tap_history(spark, folder).inputFiles()
    ] == ["taps.parquet"]
