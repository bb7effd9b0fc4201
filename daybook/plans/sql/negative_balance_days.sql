SELECT user_id, day AS "date", CAST(eod AS DECIMAL(18, 4)) AS eod_balance FROM grid
WHERE user_id IS NOT NULL AND eod < 0
