SELECT txn_id, user_id, raw_timestamp AS "timestamp", raw_amount AS amount, loaded_at, 'bad_timestamp' AS reason
FROM ledger_raw_typed WHERE ts IS NULL
UNION ALL
SELECT txn_id, user_id, raw_timestamp, raw_amount, loaded_at, 'bad_amount'
FROM ledger_raw_typed WHERE raw_amount IS NOT NULL AND typed_amount IS NULL
