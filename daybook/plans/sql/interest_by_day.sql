SELECT interest_date, count(DISTINCT user_id) AS paid_users, count(*) AS rows,
    CAST(sum(eligible_principal) AS DECIMAL(28, 4)) AS total_principal,
    CAST(sum(interest_earned) AS DECIMAL(28, 4)) AS total_interest
FROM interest GROUP BY interest_date
