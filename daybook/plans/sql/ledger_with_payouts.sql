SELECT txn_id, user_id, "timestamp", transaction_type, amount, transaction_date FROM ledger
UNION ALL
SELECT NULL, user_id, CAST(interest_date AS TIMESTAMP) + INTERVAL '23:59:59', 'interest_deposit',
    CAST(interest_earned AS DECIMAL(18, 4)), interest_date
FROM interest
