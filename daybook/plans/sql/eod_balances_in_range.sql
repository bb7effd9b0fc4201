SELECT u.user_id, c.day AS "date",
    CAST(coalesce((SELECT sum(s.change) FROM signed s
                   WHERE s.user_id = u.user_id AND s.transaction_date <= c.day), 0) AS DECIMAL(18, 4)) AS eod_balance
FROM users u
CROSS JOIN (SELECT CAST(unnest(generate_series(DATE '2024-02-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS day) c
