"""DuckDB reference SQL for the data quality queries, used as expected results in tests."""

from slotwise.features.plain_sql import (
    EVENT_LOG,
    IN_HISTORY,
    IN_LABEL_WEEK,
    PAYS,
    PRINTS,
    TAPS,
    build_join_condition,
)
from slotwise.plans.plain_sql import LATEST_RELOADS

_LOOKBACK_DAYS = """(
    SELECT unnest(['prints', 'taps', 'pays']) AS source, DATE '2020-11-03' + n::INTEGER AS day FROM range(28) days(n)
)"""

READINESS = f"""
    SELECT source, day, count(load_day) AS n_rows, count(load_day) > 0 AS is_ready
    FROM {_LOOKBACK_DAYS} LEFT JOIN (FROM {EVENT_LOG} WHERE load_day <= DATE '2020-12-01') USING (source, day)
    GROUP BY source, day"""

VOLUME_ANOMALIES = f"""
    WITH volumes AS (SELECT source, day, count(*) AS n FROM {EVENT_LOG} GROUP BY ALL),
    compared AS (
        SELECT d.source, d.day, coalesce(max(n) FILTER (back = 0), 0) AS n_rows,
            median(coalesce(n, 0)) FILTER (back > 0) AS baseline
        FROM (SELECT *, unnest(range(15))::INTEGER AS back FROM {_LOOKBACK_DAYS}) d
        LEFT JOIN volumes v ON v.source = d.source AND v.day = d.day - back
        GROUP BY ALL
    )
    SELECT *,
        CASE WHEN 2 * n_rows < baseline THEN 'low' WHEN n_rows > 2 * baseline THEN 'high' ELSE 'normal' END AS verdict
    FROM compared"""

ARRIVAL_LAGS = f"""
    WITH lags AS (
        SELECT source, load_day - day AS lag_days, count(*) AS n_rows
        FROM {EVENT_LOG} WHERE day IS NOT NULL GROUP BY ALL
    )
    SELECT a.source, a.lag_days, a.n_rows,
        sum(b.n_rows) FILTER (b.lag_days <= a.lag_days) / sum(b.n_rows) AS arrived_share
    FROM lags a JOIN lags b USING (source) GROUP BY ALL"""


def _column_profile_sql(source: str, column: str) -> str:
    top_value_sql = f"FROM {source} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1"
    return f"""
        SELECT '{source}' AS source, '{column.removeprefix("event_data.")}' AS column_name, count(*) AS n_rows,
            count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct,
            min({column})::VARCHAR AS min_value, max({column})::VARCHAR AS max_value,
            (SELECT {column}::VARCHAR {top_value_sql}) AS top_value, coalesce((SELECT count(*) {top_value_sql}), 0) AS top_count
        FROM {source}"""


_EVENT_COLUMNS = ("day", "event_data.position", "event_data.value_prop", "user_id")
_COLUMNS = {
    "prints": _EVENT_COLUMNS,
    "taps": _EVENT_COLUMNS,
    "pays": ("pay_date", "total", "user_id", "value_prop"),
}
COLUMN_PROFILES = " UNION ALL ".join(
    _column_profile_sql(source, column)
    for source in _COLUMNS
    for column in _COLUMNS[source]
)

SPELLING_VARIANTS = f"""
    SELECT value_prop, normal_form,
        first(value_prop) OVER (PARTITION BY normal_form ORDER BY n_rows DESC, value_prop) AS preferred, n_rows
    FROM (
        SELECT value_prop, nfc_normalize(lower(trim(value_prop, ' '))) AS normal_form, count(*) AS n_rows
        FROM {EVENT_LOG} WHERE value_prop IS NOT NULL GROUP BY value_prop
    )
    QUALIFY count(*) OVER (PARTITION BY normal_form) > 1"""

DUPLICATE_ROWS = f"""
    SELECT source, day, count(*) AS n_rows, count(*) FILTER (copy_no = 1) AS n_distinct,
        count(*) FILTER (load_day > first_load) AS n_resent, max(copy_no) AS max_copies
    FROM (
        SELECT *, row_number() OVER copies AS copy_no, min(load_day) OVER copies AS first_load FROM {EVENT_LOG}
        WINDOW copies AS (PARTITION BY source, day, user_id, value_prop, position, total)
    )
    GROUP BY ALL"""

RELOAD_CHANGES = f"""
    SELECT user_id, value_prop, position, day, count(*) FILTER (is_old) AS n_before,
        count(*) FILTER (NOT is_old) AS n_after,
        CASE WHEN n_before = 0 THEN 'added' WHEN n_after = 0 THEN 'removed' ELSE 'recounted' END AS change
    FROM (
        SELECT *, true AS is_old FROM {TAPS} WHERE day IN (SELECT day FROM tap_reloads)
        UNION ALL SELECT *, false FROM {LATEST_RELOADS}
    )
    GROUP BY user_id, value_prop, position, day HAVING n_before <> n_after"""

UNMATCHED_TAPS = f"""
    SELECT user_id, value_prop, position, day, CASE
        WHEN user_id IS NULL OR value_prop IS NULL OR position IS NULL OR day IS NULL THEN 'null_key'
        WHEN EXISTS (FROM {PRINTS} p WHERE {build_join_condition("p", "t", "position")} AND p.day = t.day - 1) THEN 'day_before'
        WHEN EXISTS (FROM {PRINTS} p WHERE {build_join_condition("p", "t", "day")}) THEN 'other_position'
        ELSE 'no_print' END AS reason
    FROM {TAPS} t WHERE NOT EXISTS (FROM {PRINTS} p WHERE {build_join_condition("p", "t", "position", "day")})"""

SUSPECT_USERS = """
    WITH users AS (
        SELECT user_id, count(*) AS n_prints, (SELECT count(*) FROM taps t WHERE t.user_id = p.user_id) AS n_taps
        FROM prints p WHERE user_id IS NOT NULL GROUP BY user_id
    )
    SELECT * FROM (
        SELECT *, n_prints > 20 * (SELECT median(n_prints) FROM users) AS is_heavy,
            n_prints >= 50 AND 10 * n_taps >= 7 * n_prints AS is_robot
        FROM users
    ) WHERE is_heavy OR is_robot"""

FAN_OUT_BY_OFFER = f"""
    SELECT value_prop, count(print_taps) AS n_prints,
        coalesce(sum(if(print_taps = 0, 1, print_taps)), 0)::BIGINT AS n_feature_rows,
        count(pay_taps) AS n_matched_pays, coalesce(sum(pay_taps), 0)::BIGINT AS n_pairs,
        coalesce(sum(total), 0)::DECIMAL(28, 2) AS sum_once,
        coalesce(sum(total * pay_taps), 0)::DECIMAL(28, 2) AS sum_paired
    FROM (
        SELECT value_prop, (SELECT count(*) FROM {TAPS} t WHERE {build_join_condition("t", "p", "position", "day")}) AS print_taps
        FROM {PRINTS} p WHERE {IN_LABEL_WEEK}
        UNION ALL BY NAME
        SELECT value_prop, total, (SELECT count(*) FROM {TAPS} t WHERE {build_join_condition("t", "y", "day")}) AS pay_taps
        FROM {PAYS} y WHERE {IN_HISTORY}
    )
    WHERE pay_taps IS DISTINCT FROM 0 GROUP BY value_prop"""

LABELS_BY_WAIT = f"""
    WITH builds AS (
        SELECT unnest(range(8)) AS wait_days, load_day - DATE '2020-12-01' AS print_after,
            (SELECT min(t.load_day) FROM {TAPS} t WHERE {build_join_condition("t", "p", "position", "day")}) - DATE '2020-12-01'
                AS tap_after
        FROM {PRINTS} p WHERE {IN_LABEL_WEEK}
    )
    SELECT wait_days, count(*) FILTER (print_after <= wait_days) AS n_prints,
        count(*) FILTER (print_after > wait_days) AS n_missing,
        count(*) FILTER (print_after <= wait_days AND tap_after <= wait_days) AS n_tapped,
        count(*) FILTER (print_after <= wait_days AND tap_after > wait_days) AS n_mislabelled
    FROM builds GROUP BY wait_days"""
