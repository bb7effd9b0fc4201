-- Version 1: interest on rows landed and rates published by 2024-07-01 00:00:00; version 2: on all rows.
SELECT * FROM (
    WITH e_ledger AS (SELECT * FROM ledger WHERE loaded_at <= TIMESTAMP '2024-07-01 00:00:00'),
    e_rates AS (SELECT * FROM rates WHERE published_at <= TIMESTAMP '2024-07-01 00:00:00'),
    e_users AS (SELECT DISTINCT user_id FROM e_ledger WHERE user_id IS NOT NULL),
    e_daily AS (
        SELECT user_id, transaction_date AS d,
            sum(CASE WHEN transaction_type = 'withdrawal' THEN -amount ELSE amount END) AS net
        FROM e_ledger GROUP BY user_id, transaction_date
    ),
    e_active AS (SELECT DISTINCT user_id, transaction_date AS d FROM e_ledger),
    e_grid AS (
        SELECT u.user_id, c.day, sum(coalesce(x.net, 0)) OVER (PARTITION BY u.user_id ORDER BY c.day) AS eod
        FROM e_users u CROSS JOIN cal c LEFT JOIN e_daily x ON x.user_id = u.user_id AND x.d = c.day
    ),
    e_panel AS (
        SELECT g.user_id, g.day, coalesce(lag(g.eod) OVER (PARTITION BY g.user_id ORDER BY g.day), 0) AS sod,
            a.user_id IS NOT NULL AS moved
        FROM e_grid g LEFT JOIN e_active a ON a.user_id = g.user_id AND a.d = g.day - INTERVAL 1 DAY
    ),
    e_interest AS (
        SELECT p.user_id, p.day AS interest_date, p.sod AS eligible_principal, r.rate,
            round(CAST(p.sod AS DECIMAL(38, 4)) * r.rate, 4) AS interest_earned
        FROM e_panel p JOIN e_rates r ON r."date" = p.day
        WHERE p.sod > 100 AND NOT p.moved AND round(CAST(p.sod AS DECIMAL(38, 4)) * r.rate, 4) > 0
    )
    SELECT user_id, interest_date, CAST(eligible_principal AS DECIMAL(18, 4)) AS eligible_principal, rate,
        CAST(interest_earned AS DECIMAL(18, 4)) AS interest_earned, 1 AS version
    FROM e_interest
    UNION ALL
    SELECT user_id, interest_date, CAST(eligible_principal AS DECIMAL(18, 4)), rate,
        CAST(interest_earned AS DECIMAL(18, 4)), 2
    FROM interest
)
