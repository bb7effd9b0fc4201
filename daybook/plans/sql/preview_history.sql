SELECT user_id, "timestamp", transaction_type, amount,
    CAST(sum(change) OVER (PARTITION BY user_id ORDER BY "timestamp", txn_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18, 4))
        AS balance_after_transaction
FROM signed
ORDER BY user_id NULLS FIRST, "timestamp", txn_id
LIMIT 30
