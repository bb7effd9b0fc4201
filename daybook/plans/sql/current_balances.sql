SELECT user_id, CAST(coalesce(sum(change), 0) AS DECIMAL(18, 4)) AS balance, count(*) AS transactions,
    max("timestamp") AS last_timestamp
FROM signed
WHERE user_id IS NOT NULL
GROUP BY user_id
