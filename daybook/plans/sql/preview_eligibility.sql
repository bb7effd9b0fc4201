SELECT user_id, interest_date, CAST(eligible_principal AS DECIMAL(18, 4)) AS eligible_principal,
    CAST(balance_sod AS DECIMAL(18, 4)) AS balance_sod, had_transactions_on_prev_day
FROM eligibility WHERE eligible_principal > 0
ORDER BY user_id NULLS FIRST, interest_date LIMIT 30
