SELECT user_id, min(interest_date) AS first_day, max(interest_date) AS last_day, reason, count(*) AS days, sum(earned) AS interest_earned
FROM (
    SELECT *, interest_date - CAST(row_number() OVER (PARTITION BY user_id, reason ORDER BY interest_date) AS INTEGER) AS period
    FROM (
        SELECT e.user_id, e.interest_date, coalesce(i.earned, 0) AS earned,
            CASE WHEN balance_sod <= 100 THEN 'low_balance' WHEN had_transactions_on_prev_day THEN 'moved'
                WHEN NOT EXISTS (SELECT 1 FROM rates r WHERE r."date" = e.interest_date AND r.rate > 0) THEN 'no_rate'
                WHEN i.earned IS NULL THEN 'too_small' ELSE 'paid' END AS reason
        FROM eligibility e
        LEFT JOIN (SELECT user_id, interest_date, sum(interest_earned) AS earned FROM interest GROUP BY ALL) i
            ON i.user_id = e.user_id AND i.interest_date = e.interest_date
        WHERE e.user_id IS NOT NULL
    )
)
GROUP BY user_id, reason, period
