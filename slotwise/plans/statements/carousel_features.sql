-- The training table in Spark SQL, for any pivot_date and environment.
-- Events are counted before anything is joined, so a shared user id cannot overload one task.
WITH lookback AS (
    SELECT *, day >= date_sub(:pivot_date, 7) AS in_label_week
    FROM (
        SELECT 'print' AS kind, user_id, event_data.value_prop, event_data.position, day, NULL AS total
        FROM IDENTIFIER('raw_' || :environment || '_prints')
        UNION ALL
        SELECT 'tap', user_id, event_data.value_prop, event_data.position, day, NULL
        FROM IDENTIFIER('raw_' || :environment || '_taps')
        UNION ALL
        SELECT 'pay', user_id, value_prop, NULL, pay_date, total
        FROM IDENTIFIER('raw_' || :environment || '_pays')
    )
    WHERE day BETWEEN date_sub(:pivot_date, 28) AND date_sub(:pivot_date, 1)
),

impressions AS (
    SELECT user_id, value_prop, position, day,
        count_if(kind = 'print') AS n_prints,
        count(user_id, value_prop, position) FILTER (WHERE kind = 'tap') AS n_matching_taps
    FROM lookback
    WHERE in_label_week AND kind <> 'pay'
    GROUP BY ALL
    HAVING n_prints > 0
),

slot_history AS (
    SELECT user_id, value_prop, position, count_if(kind = 'print') AS seen, count_if(kind = 'tap') AS tapped
    FROM lookback
    WHERE NOT in_label_week AND kind <> 'pay'
    GROUP BY ALL
),

-- A payment counts once for each tap of its day.
payment_history AS (
    SELECT user_id, value_prop, sum(n_pays * n_taps) AS paid, sum(amount * n_taps) AS spent
    FROM (
        SELECT user_id, value_prop, day,
            count_if(kind = 'tap') AS n_taps, count_if(kind = 'pay') AS n_pays, sum(total) AS amount
        FROM lookback
        WHERE NOT in_label_week AND kind <> 'print'
        GROUP BY ALL
    )
    WHERE n_taps > 0 AND n_pays > 0
    GROUP BY ALL
),

-- An impression stands for prints times taps rows.
counted AS (
    SELECT user_id, value_prop, position, day,
        CAST(n_matching_taps > 0 AS BIGINT) AS bol_tap_same_day,
        coalesce(seen, 0) AS q_prints_past,
        coalesce(tapped, 0) AS q_taps_past,
        coalesce(paid, 0) AS q_pays_past,
        CAST(coalesce(spent, 0) AS DECIMAL(28, 2)) AS sum_pays_past,
        n_prints * greatest(n_matching_taps, 1) AS n_copies
    FROM impressions
    LEFT JOIN slot_history USING (user_id, value_prop, position)
    LEFT JOIN payment_history USING (user_id, value_prop)
),

-- A few copies are written out where they are. Many are first cut into runs, which are spread over all tasks.
runs AS (
    SELECT * FROM counted WHERE n_copies <= 256
    UNION ALL
    SELECT * EXCEPT (n_copies, run_length, still_to_write), least(run_length, still_to_write)
    FROM (
        SELECT /*+ REPARTITION(:n_tasks, user_id, value_prop, position, day, still_to_write) */
            *, explode(sequence(n_copies, 1, -run_length)) AS still_to_write
        FROM (SELECT *, greatest(ceil(sqrt(n_copies)), 256) AS run_length FROM counted WHERE n_copies > 256)
    )
)

SELECT * EXCEPT (n_copies, copy_no)
FROM runs
LATERAL VIEW explode(sequence(1, n_copies)) AS copy_no
