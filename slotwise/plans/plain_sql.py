"""DuckDB reference SQL for the tables that the jobs write, used as expected results in tests."""

from slotwise.features.plain_sql import (
    EVENT_LOG,
    IN_HISTORY,
    IN_LABEL_WEEK,
    IN_LOOKBACK,
    PAYS,
    PRINTS,
    TAPS,
    TRAINING_TABLE,
    build_training_table_sql,
)
from slotwise.periods import date_range
from slotwise.sources.plain_sql import (
    ACCEPTED_FILES,
    FILE_VALIDATION_RESULTS,
    VALIDATED_LINES,
)

_ACCEPTED_RECORDS = (
    f"(SELECT * FROM {VALIDATED_LINES} JOIN {ACCEPTED_FILES} USING (file_id))"
)

LOADED_RECORDS = f"""
    SELECT source, day, user_id, value_prop, position, total FROM {_ACCEPTED_RECORDS} WHERE environment = 'prd'"""

DAILY_LOAD_CHANGES = f"""
    WITH records AS MATERIALIZED (
        SELECT * FROM {VALIDATED_LINES} SEMI JOIN (FROM ({FILE_VALIDATION_RESULTS}) WHERE verdict = 'ok') USING (file_id)
    ), standing AS (
        SELECT run_date, file_id FROM source_files, (SELECT DATE '2020-11-30' + n::INT AS run_date FROM range(10) r(n))
        WHERE environment = 'prd' AND source_name IN ('prints', 'taps', 'pays')
            AND delivered_at <= run_date + INTERVAL 3 HOUR
        QUALIFY row_number() OVER (PARTITION BY run_date, file_path ORDER BY delivered_at DESC, file_id DESC) = 1
    )
    SELECT run_date, source, day, count(*) FILTER (was_in IS NULL) AS n_added,
        count(*) FILTER (is_in IS NULL) AS n_withdrawn, count(is_in) AS n_rows,
        count(DISTINCT user_id) FILTER (is_in) AS n_users
    FROM (SELECT *, true AS is_in FROM standing)
    FULL JOIN (SELECT run_date + 1 AS run_date, file_id, true AS was_in FROM standing) USING (run_date, file_id)
    JOIN records USING (file_id)
    WHERE run_date <= DATE '2020-12-09' GROUP BY ALL HAVING n_added + n_withdrawn > 0"""

UNPAID_TAPS = f"""
    SELECT * FROM (
        SELECT user_id, value_prop, count(*) AS n_tapped, max(day) AS last_tap_day, sum_pays_past
        FROM ({TRAINING_TABLE}) WHERE bol_tap_same_day = 1 AND sum_pays_past >= 9.50 GROUP BY ALL
    ) t
    WHERE last_tap_day <= DATE '2020-11-29' AND NOT EXISTS (
        FROM pays y WHERE y.user_id = t.user_id AND y.value_prop = t.value_prop
            AND pay_date BETWEEN last_tap_day AND DATE '2020-11-30')"""

LOOKBACK_PER_ENVIRONMENT = f"""
    SELECT environment, source, count(day) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT day) AS n_days
    FROM (
        SELECT environment, unnest(['prints', 'taps', 'pays']) AS source
        FROM unnest(['dev', 'uat', 'prd']) e(environment)
    )
    LEFT JOIN (SELECT * FROM {_ACCEPTED_RECORDS} WHERE {IN_LOOKBACK}) USING (environment, source)
    GROUP BY ALL"""

_LOADED_SOURCES = [
    f"(FROM loaded WHERE source = '{name}')" for name in ("prints", "taps", "pays")
]
TRAINING_TABLE_FROM_FILES = f"""
    WITH loaded AS MATERIALIZED ({LOADED_RECORDS})
    {build_training_table_sql("2020-12-01", *_LOADED_SOURCES)}"""

TRAINING_TABLE_OF_WEEK_BEFORE = build_training_table_sql("2020-11-24")

TAPS_PER_DAY = "SELECT day, count(*) AS n_rows FROM taps GROUP BY day"

BACKFILLED_TRAINING_TABLES = " UNION ALL ".join(
    f"SELECT DATE '{pivot}' AS pivot_date, * FROM ({build_training_table_sql(str(pivot))})"
    for pivot in date_range("2020-11-22", "2020-12-01")
)


def _training_table_as_of_sql(pivot: str) -> str:
    return build_training_table_sql(
        pivot,
        *(
            f"(FROM {relation} WHERE load_day <= DATE '{pivot}')"
            for relation in (PRINTS, TAPS, PAYS)
        ),
    )


def _daily_run_sql(pivot: str) -> str:
    loaded_day_count_sql = f"""(
        SELECT count(DISTINCT (source, day)) FROM {EVENT_LOG}
        WHERE load_day <= DATE '{pivot}' AND DATE '{pivot}' - day BETWEEN 1 AND 28)"""
    return f"""(
        SELECT DATE '{pivot}' AS pivot_date, 'built' AS status, * FROM ({_training_table_as_of_sql(pivot)}) WHERE {loaded_day_count_sql} = 84
        UNION ALL BY NAME SELECT DATE '{pivot}' AS pivot_date, 'held' AS status WHERE {loaded_day_count_sql} < 84)"""


DAILY_RUNS = " UNION ALL ".join(
    _daily_run_sql(str(pivot)) for pivot in date_range("2020-11-27", "2020-12-03")
)

LATEST_RELOADS = """(
    SELECT user_id, event_data.value_prop, event_data.position, day, load_day FROM tap_reloads r
    WHERE load_day = (SELECT max(load_day) FROM tap_reloads other WHERE other.day = r.day)
)"""
RELOADED_TAPS = f"""
    SELECT * FROM {TAPS} t WHERE NOT EXISTS (FROM tap_reloads r WHERE r.day = t.day)
    UNION ALL SELECT * FROM {LATEST_RELOADS}"""

TRAINING_TABLES_AFTER_RELOAD = " UNION ALL ".join(
    f"""SELECT DATE '{pivot}' AS pivot_date,
        EXISTS (FROM tap_reloads r WHERE DATE '{pivot}' - r.day BETWEEN 1 AND 28) AS was_rebuilt, *
    FROM ({build_training_table_sql(pivot, taps=f"({RELOADED_TAPS})")})"""
    for pivot in ("2020-11-10", "2020-11-17", "2020-11-24", "2020-12-01")
)

LATE_ROW_CHANGES = f"""
    WITH old AS (SELECT *, count(*) AS n_copies FROM ({_training_table_as_of_sql("2020-12-01")}) GROUP BY ALL),
        new AS (SELECT *, count(*) AS n_copies FROM ({TRAINING_TABLE}) GROUP BY ALL)
    SELECT new.*,
        CASE WHEN old.n_copies IS NULL THEN 'inserted' WHEN old IS DISTINCT FROM new THEN 'updated' ELSE 'unchanged' END
            AS change
    FROM new LEFT JOIN old
        ON old.day = new.day AND old.user_id IS NOT DISTINCT FROM new.user_id
        AND old.value_prop IS NOT DISTINCT FROM new.value_prop AND old.position IS NOT DISTINCT FROM new.position"""

SLOT_HISTORY = f"""
    SELECT user_id, value_prop, position,
        count(*) FILTER (source = 'prints') AS q_prints_past, count(*) FILTER (source = 'taps') AS q_taps_past
    FROM {EVENT_LOG}
    WHERE {IN_HISTORY} AND user_id IS NOT NULL AND value_prop IS NOT NULL AND position IS NOT NULL
    GROUP BY ALL"""

DAILY_ACTIVITY = f"""
    SELECT day, user_id, value_prop, count(*) FILTER (source = 'prints') AS n_prints,
        count(*) FILTER (source = 'taps') AS n_taps, count(*) FILTER (source = 'pays') AS n_pays,
        coalesce(sum(total), 0)::DECIMAL(28, 2) AS sum_pays, max(load_day) AS last_load_day
    FROM {EVENT_LOG} GROUP BY ALL"""

TRAINING_TABLE_CHECKS = f"""
    WITH t AS MATERIALIZED ({TRAINING_TABLE})
    SELECT rule_name, is_blocking, (SELECT count(*) FROM t) AS n_rows, n_failed
    FROM (
        SELECT 'day_outside_week', true, count(*) FROM t WHERE ({IN_LABEL_WEEK}) IS NOT TRUE
        UNION ALL SELECT 'null_feature', true, count(*) FROM t
            WHERE bol_tap_same_day + q_prints_past + q_taps_past + q_pays_past + sum_pays_past IS NULL
        UNION ALL SELECT 'null_key', false, count(*)
        FROM t WHERE user_id IS NULL OR value_prop IS NULL OR position IS NULL
        UNION ALL SELECT 'taps_above_prints', false, count(*) FROM t WHERE q_taps_past > q_prints_past
        UNION ALL SELECT 'negative_amount', false, count(*) FROM t WHERE sum_pays_past < 0
        UNION ALL SELECT 'repeated_row', false, count(*) FROM (FROM t EXCEPT ALL SELECT DISTINCT * FROM t)
    ) rules(rule_name, is_blocking, n_failed)"""

DAYS_AFTER_COMPACTION = """
    SELECT day, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT load_day) AS n_loads
    FROM prints GROUP BY day"""
