SELECT user_id, d AS "date",
    CAST(sum(net) OVER (PARTITION BY user_id ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS DECIMAL(18, 4)) AS closing_balance
FROM daily
