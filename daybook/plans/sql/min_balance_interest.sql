SELECT q.user_id, q.interest_date, CAST(q.principal AS DECIMAL(18, 4)) AS eligible_principal, r.rate,
    CAST(round(CAST(q.principal AS DECIMAL(38, 4)) * r.rate, 4) AS DECIMAL(18, 4)) AS interest_earned
FROM (
    SELECT p.user_id, p.day AS interest_date,
        CASE WHEN p.day = (SELECT first_day FROM bounds) THEN 0
             ELSE least(p.sod_prev, coalesce(h.day_low, p.sod_prev)) END AS principal
    FROM (
        SELECT user_id, day, coalesce(lag(sod) OVER (PARTITION BY user_id ORDER BY day), 0) AS sod_prev FROM panel
        WHERE user_id IS NOT NULL
    ) p
    LEFT JOIN (
        SELECT user_id, d, min(coalesce(running, 0)) AS day_low
        FROM (
            SELECT user_id, transaction_date AS d,
                sum(change) OVER (PARTITION BY user_id ORDER BY "timestamp", txn_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
            FROM signed WHERE user_id IS NOT NULL
        ) GROUP BY user_id, d
    ) h ON h.user_id = p.user_id AND h.d = p.day - INTERVAL 1 DAY
) q
JOIN rates r ON r."date" = q.interest_date
WHERE q.principal > 100 AND round(CAST(q.principal AS DECIMAL(38, 4)) * r.rate, 4) > 0
