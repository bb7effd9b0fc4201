SELECT transaction_date, CAST(count(DISTINCT user_id) AS DOUBLE) AS active_users FROM ledger GROUP BY transaction_date
