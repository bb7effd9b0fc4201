SELECT txn_id, user_id, "timestamp", transaction_type, amount, loaded_at
FROM wallet_txns
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at) = 1
