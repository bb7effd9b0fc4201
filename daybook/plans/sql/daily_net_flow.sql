SELECT transaction_date, count(*) AS rows, count(DISTINCT user_id) AS active_users,
    CAST(sum(CASE WHEN transaction_type = 'withdrawal' THEN 0 ELSE coalesce(amount, 0) END) AS DECIMAL(28, 4)) AS credits,
    CAST(sum(CASE WHEN transaction_type = 'withdrawal' THEN coalesce(amount, 0) ELSE 0 END) AS DECIMAL(28, 4)) AS debits,
    CAST(sum(CASE WHEN transaction_type = 'withdrawal' THEN -coalesce(amount, 0) ELSE coalesce(amount, 0) END)
         AS DECIMAL(28, 4)) AS net
FROM ledger GROUP BY transaction_date
