"""DuckDB SQL reference implementations of the payment queries, used for expected results in tests."""

from slotwise.features.plain_sql import PAYS, PRINTS, TAPS, build_join_condition


def payment_tap_pairs_sql(pays: str, taps: str) -> str:
    return f"""
        SELECT y.user_id, y.value_prop, y.day, t.position, y.total
        FROM {pays} y JOIN {taps} t ON {build_join_condition("t", "y", "day")}"""


SAME_DAY_PAIRS = payment_tap_pairs_sql(PAYS, TAPS)

REVENUE_BY_CHANNEL = f"""
    SELECT day AS pay_date, value_prop, channel, count(*) AS n_pays, count(DISTINCT user_id) AS n_payers,
        coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue
    FROM (
        SELECT *, CASE
            WHEN EXISTS (FROM {TAPS} t WHERE {build_join_condition("t", "y", "day")}) THEN 'tapped'
            WHEN EXISTS (FROM {PRINTS} p WHERE {build_join_condition("p", "y", "day")}) THEN 'shown'
            ELSE 'unexposed' END AS channel
        FROM {PAYS} y
    )
    GROUP BY ALL"""

_NUMBERED_PAYS = f"(SELECT *, row_number() OVER () AS pay_no FROM {PAYS})"
_IN_WEEK_BEFORE = (
    f"{build_join_condition('t', 'y')} AND t.day BETWEEN y.day - 7 AND y.day"
)

LAST_TAP_CREDIT = f"""
    SELECT y.user_id, y.value_prop, y.day AS pay_date, y.total,
        t.day AS tap_day, t.position AS tap_position, y.day - t.day AS lag_days
    FROM {_NUMBERED_PAYS} y LEFT JOIN {TAPS} t ON {_IN_WEEK_BEFORE}
    QUALIFY row_number() OVER (PARTITION BY pay_no ORDER BY t.day DESC, t.position NULLS LAST) = 1"""

SHARED_TAP_CREDIT = f"""
    SELECT value_prop, position, sum(1 / n) AS credited_pays, sum(coalesce(total, 0)::DOUBLE / n) AS credited_revenue
    FROM (
        SELECT t.value_prop, t.position, y.total, count(*) OVER (PARTITION BY pay_no) AS n
        FROM {_NUMBERED_PAYS} y JOIN {TAPS} t ON {_IN_WEEK_BEFORE}
    )
    GROUP BY ALL"""

CONVERSION_CURVES = f"""
    WITH waits AS (
        SELECT value_prop, start, (
            SELECT min(y.day) FROM {PAYS} y WHERE {build_join_condition("y", "s")} AND y.day BETWEEN start AND DATE '2020-11-30'
        ) AS paid_on
        FROM (SELECT user_id, value_prop, min(day) AS start FROM {TAPS} WHERE day < DATE '2020-12-01' GROUP BY ALL) s
        WHERE user_id IS NOT NULL AND value_prop IS NOT NULL
    ), steps AS (
        SELECT value_prop, lag_days,
            count(*) FILTER (coalesce(paid_on, DATE '2020-11-30') - start >= lag_days) AS n_at_risk,
            count(*) FILTER (paid_on - start = lag_days) AS n_converted
        FROM (SELECT DISTINCT value_prop, paid_on - start AS lag_days FROM waits WHERE paid_on IS NOT NULL)
        JOIN waits USING (value_prop) GROUP BY ALL
    )
    SELECT *,
        1 - product(1 - n_converted / n_at_risk) OVER (PARTITION BY value_prop ORDER BY lag_days) AS converted_share
    FROM steps"""

TOP_PAYERS = """
    SELECT value_prop, row_number() OVER (PARTITION BY value_prop ORDER BY amount DESC, user_id) AS payer_rank,
        user_id, n_pays, amount, amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY value_prop), 0) AS revenue_share
    FROM (
        SELECT value_prop, user_id, count(*) AS n_pays, coalesce(sum(total), 0)::DECIMAL(28, 2) AS amount
        FROM pays WHERE user_id IS NOT NULL AND value_prop IS NOT NULL GROUP BY ALL
    )
    QUALIFY payer_rank <= 10"""

RFM_SCORES = """
    SELECT *,
        1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
        1 + 5 * (rank() OVER (ORDER BY n_pays) - 1) // count(*) OVER () AS frequency_score,
        1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS amount_score
    FROM (
        SELECT user_id, DATE '2020-12-01' - max(pay_date) AS recency_days, count(*) AS n_pays,
            coalesce(sum(total), 0)::DECIMAL(28, 2) AS amount
        FROM pays WHERE user_id IS NOT NULL AND pay_date < DATE '2020-12-01' GROUP BY ALL
    )"""

HOLDOUT_EFFECTS = """
    WITH counted AS (
        SELECT * FROM (SELECT *, false AS is_holdout FROM pays UNION ALL SELECT *, true FROM holdout_pays)
        JOIN experiment_users USING (user_id, is_holdout) WHERE value_prop IS NOT NULL
    ), per_user AS (
        SELECT u.is_holdout, offer, count(c.user_id)::DOUBLE AS pays, coalesce(sum(total), 0)::DOUBLE AS revenue,
            (count(c.user_id) > 0)::DOUBLE AS payer
        FROM experiment_users u CROSS JOIN (SELECT value_prop AS offer FROM counted UNION SELECT NULL)
        LEFT JOIN counted c ON c.user_id = u.user_id AND c.value_prop = coalesce(offer, c.value_prop)
        GROUP BY u.user_id, u.is_holdout, offer
    ), groups AS (
        SELECT metric, offer, is_holdout, count(*) AS n, avg(value) AS mean, var_samp(value) AS variance
        FROM (UNPIVOT per_user ON pays, revenue, payer INTO NAME metric VALUE value) GROUP BY ALL HAVING n > 1
    )
    SELECT a.metric, a.offer AS value_prop, a.n AS n_carousel, b.n AS n_holdout, a.mean AS mean_carousel,
        b.mean AS mean_holdout, a.mean - b.mean AS effect, 1.96 * sqrt(a.variance / a.n + b.variance / b.n) AS margin
    FROM groups a JOIN groups b ON a.metric = b.metric AND a.offer IS NOT DISTINCT FROM b.offer
    WHERE b.is_holdout AND NOT a.is_holdout"""
