SELECT user_id, next_day AS interest_date, balance, moved, rate,
    CASE WHEN balance > 100 AND NOT moved THEN greatest(coalesce(round(CAST(balance AS DECIMAL(38, 4)) * rate, 4), 0), 0) ELSE 0 END AS expected_interest
FROM (
    SELECT user_id, coalesce(sum(change), 0) AS balance,
        max(transaction_date) = (SELECT max(transaction_date) FROM ledger) AS moved,
        CAST((SELECT max(transaction_date) FROM ledger) + 1 AS DATE) AS next_day
    FROM signed WHERE user_id IS NOT NULL GROUP BY user_id
)
LEFT JOIN (
    SELECT rate FROM rates WHERE rate IS NOT NULL AND "date" <= (SELECT max(transaction_date) FROM ledger) + 1
    ORDER BY "date" DESC, published_at DESC, rate DESC LIMIT 1
) ON true
