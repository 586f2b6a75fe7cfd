"""Row-level DuckDB reference SQL for the feature queries, used to compute expected results in tests."""

PRINTS = "(SELECT user_id, event_data.value_prop, event_data.position, day, load_day FROM prints)"
TAPS = "(SELECT user_id, event_data.value_prop, event_data.position, day, load_day FROM taps)"
PAYS = "(SELECT user_id, value_prop, pay_date AS day, total, load_day FROM pays)"
EVENT_LOG = f"""(
    SELECT 'prints' AS source, * FROM {PRINTS}
    UNION ALL BY NAME SELECT 'taps' AS source, * FROM {TAPS}
    UNION ALL BY NAME SELECT 'pays' AS source, * FROM {PAYS}
)"""

IN_LOOKBACK = "day BETWEEN DATE '2020-11-03' AND DATE '2020-11-30'"
IN_HISTORY = "day BETWEEN DATE '2020-11-03' AND DATE '2020-11-23'"
IN_LABEL_WEEK = "day BETWEEN DATE '2020-11-24' AND DATE '2020-11-30'"


def build_join_condition(left: str, right: str, *extra_keys: str) -> str:
    """Build an equi-join condition on user, offer and ``extra_keys``."""
    return " AND ".join(
        f"{left}.{name} = {right}.{name}"
        for name in ("user_id", "value_prop", *extra_keys)
    )


def _build_history_columns_sql(
    period_filter: str,
    prints: str = PRINTS,
    taps: str = TAPS,
    pays: str = PAYS,
    join: str = "JOIN",
) -> str:
    """Build SQL for the four history columns of print ``p``, aggregating the rows ``h`` that match ``period_filter``."""
    slot_clause = (
        f"h WHERE {build_join_condition('h', 'p', 'position')} AND h.{period_filter}"
    )
    payments_clause = f"{pays} h {join} {taps} t ON {build_join_condition('t', 'h', 'day')} WHERE {build_join_condition('h', 'p')} AND h.{period_filter}"
    return f"""
        (SELECT count(*) FROM {prints} {slot_clause}) AS q_prints_past,
        (SELECT count(*) FROM {taps} {slot_clause}) AS q_taps_past,
        (SELECT count(*) FROM {payments_clause}) AS q_pays_past,
        coalesce((SELECT sum(h.total) FROM {payments_clause}), 0)::DECIMAL(28, 2) AS sum_pays_past"""


def build_training_table_sql(
    pivot: str, prints: str = PRINTS, taps: str = TAPS, pays: str = PAYS
) -> str:
    """The training table of ``pivot`` over three flat relations."""
    history_sql = _build_history_columns_sql(
        f"day - DATE '{pivot}' BETWEEN -28 AND -8", prints, taps, pays
    )
    return f"""
        SELECT p.user_id, p.value_prop, p.position, p.day, (hit.day IS NOT NULL)::BIGINT AS bol_tap_same_day, {history_sql}
        FROM {prints} p LEFT JOIN {taps} hit ON {build_join_condition("hit", "p", "position", "day")}
        WHERE p.day - DATE '{pivot}' BETWEEN -7 AND -1"""


TRAINING_TABLE = build_training_table_sql("2020-12-01")

FLAT_PRINTS = f"SELECT user_id, value_prop, position, day FROM {PRINTS}"
FLAT_PAYS = f"SELECT user_id, value_prop, day, total FROM {PAYS}"
LOOKBACK_PRINTS = f"{FLAT_PRINTS} WHERE {IN_LOOKBACK}"
LABEL_WEEK_PRINTS = f"{FLAT_PRINTS} WHERE {IN_LABEL_WEEK}"
HISTORY_PRINTS = f"{FLAT_PRINTS} WHERE {IN_HISTORY}"
PERIOD_STARTS = (
    f"SELECT *, day - 7 AS label_start, day - 28 AS history_start FROM ({FLAT_PRINTS})"
)

PRINTS_WITH_TAP_DAY = f"""
    SELECT p.*, t.day AS tap_day
    FROM ({LABEL_WEEK_PRINTS}) p LEFT JOIN {TAPS} t ON {build_join_condition("t", "p", "position", "day")}"""
LABELLED_PRINTS = f"""
    SELECT * EXCLUDE (tap_day), (tap_day IS NOT NULL)::BIGINT AS bol_tap_same_day FROM ({PRINTS_WITH_TAP_DAY})"""

PRINT_HISTORY = f"""
    SELECT user_id, value_prop, position, count(*) AS q_prints_past
    FROM {PRINTS} WHERE {IN_HISTORY} GROUP BY ALL"""
TAP_HISTORY = f"""
    SELECT user_id, value_prop, position, count(*) AS q_taps_past
    FROM {TAPS} WHERE {IN_HISTORY} GROUP BY ALL"""
_PAYMENT_HISTORY = f"""
    SELECT y.user_id, y.value_prop, count(*) AS q_pays_past, coalesce(sum(total), 0)::DECIMAL(28, 2) AS sum_pays_past
    FROM {PAYS} y JOIN {TAPS} t ON {build_join_condition("t", "y", "day")} WHERE y.{IN_HISTORY} GROUP BY ALL"""
PAYMENT_COUNT_HISTORY = (
    f"SELECT user_id, value_prop, q_pays_past FROM ({_PAYMENT_HISTORY})"
)
PAYMENT_AMOUNT_HISTORY = (
    f"SELECT user_id, value_prop, sum_pays_past FROM ({_PAYMENT_HISTORY})"
)

PRINTS_WITH_PRINT_HISTORY = f"""
    SELECT p.*, q_prints_past
    FROM ({LABEL_WEEK_PRINTS}) p LEFT JOIN ({PRINT_HISTORY}) h ON {build_join_condition("h", "p", "position")}"""
PRINTS_WITH_TAP_HISTORY = f"""
    SELECT p.*, q_taps_past FROM ({LABEL_WEEK_PRINTS}) p LEFT JOIN ({TAP_HISTORY}) h ON {build_join_condition("h", "p", "position")}"""
PRINTS_WITH_PAYMENT_HISTORY = f"""
    SELECT p.*, q_pays_past, sum_pays_past
    FROM ({LABEL_WEEK_PRINTS}) p LEFT JOIN ({_PAYMENT_HISTORY}) h ON {build_join_condition("h", "p")}"""
PRINTS_WITH_HISTORY = (
    f"SELECT p.*, {_build_history_columns_sql(IN_HISTORY)} FROM ({LABEL_WEEK_PRINTS}) p"
)

TRAINING_TABLE_WITHOUT_FAN_OUT = f"""
    SELECT p.*, (EXISTS (FROM {TAPS} t WHERE {build_join_condition("t", "p", "position", "day")}))::BIGINT AS bol_tap_same_day,
        {_build_history_columns_sql(IN_HISTORY, join="SEMI JOIN")}
    FROM ({LABEL_WEEK_PRINTS}) p"""

ROLLING_TRAINING_TABLE = f"""
    SELECT p.*, (hit.day IS NOT NULL)::BIGINT AS bol_tap_same_day,
        {_build_history_columns_sql("day BETWEEN p.day - 21 AND p.day - 1")}
    FROM ({FLAT_PRINTS}) p LEFT JOIN {TAPS} hit ON {build_join_condition("hit", "p", "position", "day")}
    WHERE p.day IS NOT NULL"""

_WINDOW_COLUMNS = ", ".join(
    f"""count(*) FILTER (source = 'prints' AND age <= {days}) AS q_prints_{days}d,
        count(*) FILTER (source = 'taps' AND age <= {days}) AS q_taps_{days}d,
        count(*) FILTER (source = 'pays' AND age <= {days}) AS q_pays_{days}d,
        coalesce(sum(total) FILTER (age <= {days}), 0)::DECIMAL(28, 2) AS sum_pays_{days}d"""
    for days in (7, 14, 28)
)
MULTI_WINDOW_HISTORY = f"""
    SELECT user_id, value_prop, {_WINDOW_COLUMNS}
    FROM (SELECT *, DATE '2020-12-01' - day AS age FROM {EVENT_LOG})
    WHERE age BETWEEN 1 AND 28 AND user_id IS NOT NULL AND value_prop IS NOT NULL
    GROUP BY ALL"""

IMPRESSION_RECENCY = f"""
    SELECT p.*,
        p.day - (SELECT max(e.day) FROM {PRINTS} e WHERE {build_join_condition("e", "p")} AND e.day < p.day) AS days_since_print,
        p.day - (SELECT max(e.day) FROM {TAPS} e WHERE {build_join_condition("e", "p")} AND e.day < p.day) AS days_since_tap,
        p.day - (SELECT max(e.day) FROM {PAYS} e WHERE {build_join_condition("e", "p")} AND e.day < p.day) AS days_since_pay
    FROM ({FLAT_PRINTS}) p"""
