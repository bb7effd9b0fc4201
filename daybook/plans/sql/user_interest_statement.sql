SELECT user_id, CAST(date_trunc('month', interest_date) AS DATE) AS month, count(DISTINCT interest_date) AS days_paid,
    CAST(sum(interest_earned) AS DECIMAL(28, 4)) AS total_interest, min(interest_date) AS first_day,
    max(interest_date) AS last_day
FROM interest GROUP BY ALL
