SELECT user_id, interest_date, CAST(eligible_principal AS DECIMAL(18, 4)) AS eligible_principal, rate,
    CAST(interest_earned AS DECIMAL(18, 4)) AS interest_earned
FROM interest
