SELECT txn_id, user_id, "timestamp", transaction_type, amount, transaction_date, loaded_at FROM ledger
