SELECT user_id, day AS "date", CAST(CASE WHEN user_id IS NULL THEN 0 ELSE eod END AS DECIMAL(18, 4)) AS eod_balance
FROM grid
