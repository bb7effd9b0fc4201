SELECT user_id, interest_date, CAST(eligible_principal AS DECIMAL(18, 4)) AS eligible_principal,
    CAST(CASE WHEN user_id IS NULL THEN 0 ELSE balance_sod END AS DECIMAL(18, 4)) AS balance_sod,
    had_transactions_on_prev_day
FROM eligibility
