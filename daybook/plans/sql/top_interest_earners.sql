SELECT CAST(row_number() OVER (ORDER BY total_interest DESC, user_id) AS INTEGER) AS rank, user_id, total_interest
FROM (SELECT user_id, CAST(sum(interest_earned) AS DECIMAL(28, 4)) AS total_interest FROM interest GROUP BY user_id)
ORDER BY rank LIMIT 100
