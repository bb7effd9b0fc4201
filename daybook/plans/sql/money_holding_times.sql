SELECT * FROM (
    WITH h_once AS (
        SELECT txn_id, first(user_id ORDER BY loaded_at) AS user_id, first(ts ORDER BY loaded_at) AS ts,
            first(CASE WHEN transaction_type = 'withdrawal' THEN -typed_amount ELSE typed_amount END ORDER BY loaded_at) AS change
        FROM ledger_raw_typed GROUP BY txn_id
    ),
    h_lines AS (
        SELECT *, abs(change) AS size, change > 0 AS got,
            sum(abs(change)) OVER (PARTITION BY user_id, change > 0 ORDER BY ts, txn_id) AS upto
        FROM h_once WHERE user_id IS NOT NULL AND ts IS NOT NULL AND change != 0
    ),
    h_in AS (SELECT * FROM h_lines WHERE got),
    h_out AS (SELECT * FROM h_lines WHERE NOT got),
    h_pairs AS (
        SELECT i.user_id, i.txn_id AS in_txn_id, o.txn_id AS out_txn_id, i.ts AS in_at, o.ts AS out_at,
            least(i.upto, o.upto) - greatest(i.upto - i.size, o.upto - o.size) AS amount
        FROM h_in i JOIN h_out o ON o.user_id = i.user_id AND o.upto > i.upto - i.size AND i.upto > o.upto - o.size
    ),
    h_rest AS (
        SELECT user_id, txn_id, ts, got, size - coalesce((SELECT sum(amount) FROM h_pairs p WHERE p.in_txn_id = l.txn_id OR p.out_txn_id = l.txn_id), 0) AS rest
        FROM h_lines l
    )
    SELECT user_id, in_txn_id, out_txn_id, in_at, out_at, amount, date_diff('second', in_at, out_at) AS held_seconds FROM h_pairs
    UNION ALL
    SELECT user_id, CASE WHEN got THEN txn_id END, CASE WHEN NOT got THEN txn_id END, CASE WHEN got THEN ts END,
        CASE WHEN NOT got THEN ts END, rest, NULL FROM h_rest WHERE rest > 0
)
