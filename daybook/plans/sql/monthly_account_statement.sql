SELECT p.user_id, m.month,
    CAST(first(p.sod ORDER BY p.day) AS DECIMAL(18, 4)) AS opening_balance,
    coalesce(any_value(t.transactions), 0) AS transactions,
    CAST(coalesce(any_value(t.credits), 0) AS DECIMAL(28, 4)) AS credits,
    CAST(coalesce(any_value(t.debits), 0) AS DECIMAL(28, 4)) AS debits,
    CAST(last(p.eod ORDER BY p.day) AS DECIMAL(18, 4)) AS closing_balance,
    -- halves away from zero, in whole ten-thousandths
    CAST(sign(sum(p.eod)) * ((CAST(abs(sum(p.eod)) * 10000 AS HUGEINT) * 2 + count(*)) // (2 * count(*))) AS DECIMAL(24, 0))
        * CAST(0.0001 AS DECIMAL(5, 4)) AS average_balance,
    CAST(coalesce(any_value(i.earned), 0) AS DECIMAL(28, 4)) AS interest_earned
FROM panel p
CROSS JOIN LATERAL (SELECT CAST(date_trunc('month', p.day) AS DATE) AS month) m
LEFT JOIN (
    SELECT user_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS transactions,
        sum(CASE WHEN transaction_type = 'withdrawal' THEN 0 ELSE amount END) AS credits,
        sum(CASE WHEN transaction_type = 'withdrawal' THEN amount ELSE 0 END) AS debits
    FROM (SELECT * REPLACE (coalesce(amount, 0) AS amount, coalesce(transaction_type, '') AS transaction_type) FROM ledger)
    GROUP BY ALL
) t ON t.user_id = p.user_id AND t.month = m.month
LEFT JOIN (
    SELECT user_id, CAST(date_trunc('month', interest_date) AS DATE) AS month, sum(interest_earned) AS earned
    FROM interest GROUP BY ALL
) i ON i.user_id = p.user_id AND i.month = m.month
WHERE p.user_id IS NOT NULL
GROUP BY p.user_id, m.month
