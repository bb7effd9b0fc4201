SELECT txn_id, user_id, "timestamp", transaction_type, amount,
    CASE WHEN amount IS NULL THEN 'null' WHEN amount = 0 THEN 'zero' ELSE 'negative' END AS reason
FROM ledger WHERE amount IS NULL OR amount <= 0
