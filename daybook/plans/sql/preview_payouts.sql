SELECT user_id, CAST(interest_date AS TIMESTAMP) + INTERVAL '23:59:59' AS "timestamp",
    'interest_deposit' AS transaction_type, CAST(interest_earned AS DECIMAL(18, 4)) AS amount
FROM interest ORDER BY user_id NULLS FIRST, "timestamp", amount LIMIT 20
