SELECT user_id,
    CAST(coalesce(sum(change) FILTER (WHERE "timestamp" <= TIMESTAMP '2024-03-15 12:00:00'), 0) AS DECIMAL(18, 4))
        AS balance,
    count(*) FILTER (WHERE "timestamp" <= TIMESTAMP '2024-03-15 12:00:00') AS transactions,
    max("timestamp") FILTER (WHERE "timestamp" <= TIMESTAMP '2024-03-15 12:00:00') AS last_timestamp
FROM signed
WHERE user_id IS NOT NULL
GROUP BY user_id
