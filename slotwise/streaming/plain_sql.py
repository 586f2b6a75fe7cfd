"""DuckDB reference queries for tests: the expected output of each streaming job once all input has arrived."""

from slotwise.features.plain_sql import (
    EVENT_LOG,
    PAYS,
    PRINTS,
    TAPS,
    build_join_condition,
)
from slotwise.payments.plain_sql import payment_tap_pairs_sql
from slotwise.sources.plain_sql import VALIDATED_LINES


def _on_time_subquery(relation: str) -> str:
    return f"(SELECT * FROM {relation} WHERE load_day - day BETWEEN 1 AND 7)"


FIRST_DELIVERY_RECORDS = f"""
    SELECT source, day, user_id, value_prop, position, total FROM {VALIDATED_LINES}
    WHERE status = 'ok' AND file_id IN (
        SELECT file_id FROM source_files WHERE environment = 'prd' AND source_name IN ('prints', 'taps', 'pays')
        QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY delivered_at, file_id) = 1
    )"""

ON_TIME_DAILY_COUNTS = f"""
    SELECT day, value_prop, position, count(*) FILTER (source = 'prints') AS n_prints,
        count(*) FILTER (source = 'taps') AS n_taps, n_taps / nullif(n_prints, 0) AS tap_rate
    FROM {_on_time_subquery(EVENT_LOG)} WHERE source <> 'pays' GROUP BY day, value_prop, position"""

SLIDING_REVENUE = f"""
    SELECT day + ahead AS last_day, value_prop, count(*) AS n_pays, coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue
    FROM (SELECT *, unnest(range(7))::INTEGER AS ahead FROM {_on_time_subquery(PAYS)}) GROUP BY ALL"""

USER_OFFER_TOTALS = f"""
    SELECT user_id, value_prop, count(*) FILTER (source = 'prints') AS n_prints,
        count(*) FILTER (source = 'taps') AS n_taps,
        count(*) FILTER (source = 'pays') AS n_pays, coalesce(sum(total), 0)::DECIMAL(28, 2) AS sum_pays,
        max(day) FILTER (source = 'prints') AS last_print_day, max(day) FILTER (source = 'taps') AS last_tap_day,
        max(day) FILTER (source = 'pays') AS last_pay_day
    FROM {EVENT_LOG} WHERE user_id IS NOT NULL AND value_prop IS NOT NULL GROUP BY ALL"""

ON_TIME_LABELLED_PRINTS = f"""
    SELECT p.user_id, p.value_prop, p.position, p.day, (t.day IS NOT NULL)::BIGINT AS bol_tap_same_day
    FROM {_on_time_subquery(PRINTS)} p LEFT JOIN {_on_time_subquery(TAPS)} t ON {build_join_condition("t", "p", "position", "day")}"""

DISTINCT_ON_TIME_TAPS = (
    f"SELECT DISTINCT user_id, value_prop, position, day FROM {_on_time_subquery(TAPS)}"
)

ON_TIME_SAME_DAY_PAIRS = payment_tap_pairs_sql(
    _on_time_subquery(PAYS), _on_time_subquery(TAPS)
)

ACTIVITY_SPELLS = f"""
    WITH days AS (SELECT user_id, day, count(*) AS n FROM {_on_time_subquery(PRINTS)} WHERE user_id IS NOT NULL GROUP BY ALL),
    starts AS (
        SELECT user_id, day AS first_day FROM days d
        WHERE NOT EXISTS (FROM days e WHERE e.user_id = d.user_id AND d.day - e.day BETWEEN 1 AND 3)
    )
    SELECT d.user_id, first_day, max(day) AS last_day, count(*) AS n_days, sum(n)::BIGINT AS n_prints
    FROM days d ASOF JOIN starts s ON s.user_id = d.user_id AND d.day >= s.first_day GROUP BY ALL"""
