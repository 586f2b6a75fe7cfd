"""Reference implementations of the reports in DuckDB SQL, used to compute expected results in tests."""

from slotwise.features.plain_sql import (
    EVENT_LOG,
    PAYS,
    PRINTS,
    TAPS,
    TRAINING_TABLE,
    build_join_condition,
    build_training_table_sql,
)

_METRICS = """count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
    sum(bol_tap_same_day)::BIGINT AS n_tapped, avg(bol_tap_same_day) AS tap_rate"""

SUMMARY_BY_OFFER_AND_SLOT = (
    f"SELECT value_prop, position, {_METRICS} FROM ({TRAINING_TABLE}) GROUP BY ALL"
)

FILTER_TOTALS = f"""
    SELECT grouping(day) = 1 AS all_days, grouping(value_prop) = 1 AS all_offers,
        grouping(position) = 1 AS all_positions,
        day, value_prop, position, {_METRICS}
    FROM ({TRAINING_TABLE}) GROUP BY CUBE (day, value_prop, position) HAVING count(*) > 0"""


def _unpivot_features_sql(training_sql: str) -> str:
    return f"""(
        SELECT *, list_max([0] || [1::BIGINT << bit FOR bit IN range(63) IF 1::BIGINT << bit <= value]) AS band
        FROM (
            SELECT bol_tap_same_day AS tapped,
                unnest(['q_prints_past', 'q_taps_past', 'q_pays_past', 'sum_pays_past']) AS feature,
                unnest([q_prints_past, q_taps_past, q_pays_past, sum_pays_past]) AS value
            FROM ({training_sql})
        )
    )"""


TAP_RATE_BY_BAND = f"""
    WITH v AS MATERIALIZED {_unpivot_features_sql(TRAINING_TABLE)}
    SELECT feature, band, count(*) AS n_rows, sum(tapped)::BIGINT AS n_tapped, avg(tapped) AS tap_rate,
        avg(tapped) / nullif((SELECT avg(tapped) FROM v), 0) AS lift
    FROM v GROUP BY feature, band"""

FEATURE_STATISTICS = f"""
    SELECT feature, avg(x) AS mean_value, stddev_samp(x) AS std_dev, avg((x = 0)::INTEGER) AS zero_share,
        min(x) AS min_value,
        min(x) FILTER (100 * place >= 50 * n) AS p50, min(x) FILTER (100 * place >= 90 * n) AS p90,
        min(x) FILTER (100 * place >= 99 * n) AS p99, max(x) AS max_value,
        if(min(x) < max(x) AND min(tapped) < max(tapped), corr(x, tapped), NULL) AS label_correlation
    FROM (
        SELECT *, value::DOUBLE AS x, row_number() OVER (PARTITION BY feature ORDER BY value) AS place,
            count(*) OVER (PARTITION BY feature) AS n
        FROM {_unpivot_features_sql(TRAINING_TABLE)}
    )
    GROUP BY feature"""

FEATURE_STABILITY = f"""
    WITH bands AS (
        SELECT feature, band, count(*) FILTER (NOT is_new) AS in_old, count(*) FILTER (is_new) AS in_new
        FROM (
            SELECT *, false AS is_new FROM {_unpivot_features_sql(build_training_table_sql("2020-11-24"))}
            UNION ALL SELECT *, true FROM {_unpivot_features_sql(TRAINING_TABLE)}
        )
        GROUP BY ALL
    ), sizes AS (
        SELECT feature, sum(in_old)::BIGINT AS n_old, sum(in_new)::BIGINT AS n_new, count(*) AS n_bands
        FROM bands GROUP BY ALL
    ), shares AS (
        SELECT *, (in_old + 1) / (n_old + n_bands) AS was, (in_new + 1) / (n_new + n_bands) AS now
        FROM bands JOIN sizes USING (feature)
    )
    SELECT feature, n_old, n_new, n_bands, sum((now - was) * ln(now / was)) AS stability_index
    FROM shares GROUP BY ALL"""

_EXPOSURES = f"""(
    SELECT *, EXISTS (FROM {TAPS} t WHERE {build_join_condition("t", "e", "day")}) AS tapped
    FROM (SELECT DISTINCT user_id, value_prop, day FROM {PRINTS}) e
    WHERE user_id IS NOT NULL AND value_prop IS NOT NULL AND day IS NOT NULL
)"""

FUNNEL = f"""
    SELECT e.day, e.value_prop, count(DISTINCT e.user_id) AS n_shown,
        count(DISTINCT e.user_id) FILTER (tapped) AS n_tapped,
        count(DISTINCT y.user_id) FILTER (tapped) AS n_paid,
        coalesce(sum(total) FILTER (tapped), 0)::DECIMAL(28, 2) AS revenue
    FROM {_EXPOSURES} e LEFT JOIN {PAYS} y ON {build_join_condition("y", "e", "day")} GROUP BY ALL"""

WEEKLY_TREND = f"""
    WITH weeks AS (
        SELECT date_trunc('week', day)::DATE AS week_start, value_prop, count(*) FILTER (source = 'prints') AS n_prints,
            count(*) FILTER (source = 'taps') AS n_taps
        FROM {EVENT_LOG} WHERE day IS NOT NULL AND value_prop IS NOT NULL GROUP BY ALL HAVING n_prints > 0
    )
    SELECT *, n_taps / n_prints AS tap_rate,
        (SELECT o.n_taps / o.n_prints FROM weeks o
            WHERE o.value_prop = w.value_prop AND o.week_start = w.week_start - 7) AS previous_tap_rate,
        1 + (SELECT count(*) FROM weeks o WHERE o.week_start = w.week_start AND o.n_taps > w.n_taps) AS tap_rank
    FROM weeks w"""

FATIGUE = f"""
    SELECT value_prop, exposure_no, count(*) AS n_users, count(*) FILTER (tapped) AS n_tapped,
        avg(tapped::INTEGER) AS tap_rate
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id, value_prop ORDER BY day) AS exposure_no FROM {_EXPOSURES})
    GROUP BY ALL"""

AFFINITY = f"""
    WITH tapped AS (
        SELECT DISTINCT user_id, value_prop FROM {TAPS} WHERE user_id IS NOT NULL AND value_prop IS NOT NULL
    ), sized AS (SELECT *, count(*) OVER (PARTITION BY value_prop) AS n FROM tapped)
    SELECT a.value_prop AS offer_a, b.value_prop AS offer_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
        count(*) * (SELECT count(DISTINCT user_id) FROM tapped) / (a.n * b.n) AS lift
    FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.value_prop < b.value_prop
    GROUP BY a.value_prop, b.value_prop, a.n, b.n"""

ACTIVE_USERS = f"""
    WITH visits AS (SELECT DISTINCT source, user_id, day FROM {EVENT_LOG} WHERE user_id IS NOT NULL AND day IS NOT NULL)
    SELECT d.source, d.day, count(DISTINCT user_id) FILTER (v.day = d.day) AS users_1d,
        count(DISTINCT user_id) FILTER (v.day > d.day - 7) AS users_7d, count(DISTINCT user_id) AS users_28d
    FROM (SELECT DISTINCT source, day FROM visits) d
    JOIN visits v ON v.source = d.source AND d.day - v.day BETWEEN 0 AND 27
    GROUP BY ALL"""

RETENTION = f"""
    WITH weeks AS (
        SELECT DISTINCT source, user_id, date_trunc('week', day)::DATE AS week
        FROM {EVENT_LOG} WHERE user_id IS NOT NULL AND day IS NOT NULL
    ), cohorts AS (
        SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
        FROM weeks WHERE source = 'prints' GROUP BY user_id
    )
    SELECT cohort_week, (week - cohort_week) // 7 AS week_no, cohort_size, count(*) AS n_active,
        count(tapping.source) AS n_tapping, count(*) / cohort_size AS retention
    FROM cohorts JOIN (FROM weeks WHERE source = 'prints') USING (user_id)
    LEFT JOIN (FROM weeks WHERE source = 'taps') tapping USING (user_id, week)
    GROUP BY cohort_week, week, cohort_size"""
