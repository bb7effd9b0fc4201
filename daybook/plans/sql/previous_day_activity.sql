SELECT user_id, day AS interest_date, CAST(CASE WHEN user_id IS NULL THEN 0 ELSE sod END AS DECIMAL(18, 4)) AS balance_sod,
    moved AS had_transactions_on_prev_day
FROM panel
