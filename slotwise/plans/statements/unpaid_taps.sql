-- Whom to remind: users who have paid at least min_amount for an offer before, tapped it again
-- in the label week, and have not paid for it in the wait_days or more since.
WITH tapped AS (
    SELECT user_id, value_prop, count(*) AS n_tapped, max(day) AS last_tap_day, max(sum_pays_past) AS sum_pays_past
    FROM IDENTIFIER('product_' || :environment || '_carousel_features')
    WHERE bol_tap_same_day = 1 AND sum_pays_past >= :min_amount
    GROUP BY user_id, value_prop
),

-- Taps lie in the label week, so earlier payments need not be read.
paid AS (
    SELECT user_id, value_prop, max(pay_date) AS last_pay_date
    FROM IDENTIFIER('raw_' || :environment || '_pays')
    WHERE pay_date >= date_sub(:pivot_date, 7) AND pay_date < :pivot_date
    GROUP BY user_id, value_prop
)

SELECT user_id, value_prop, n_tapped, last_tap_day, sum_pays_past
FROM tapped LEFT JOIN paid USING (user_id, value_prop)
WHERE datediff(:pivot_date, last_tap_day) >= :wait_days AND (last_pay_date IS NULL OR last_pay_date < last_tap_day)
