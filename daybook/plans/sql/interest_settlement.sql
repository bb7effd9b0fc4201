SELECT * FROM (
    WITH s_ledger AS (
        SELECT user_id, d, sum(coalesce(change, 0)) AS net FROM (
            SELECT txn_id, first(user_id ORDER BY loaded_at) AS user_id, first(CAST(ts AS DATE) ORDER BY loaded_at) AS d,
                first(CASE WHEN transaction_type = 'withdrawal' THEN -typed_amount ELSE typed_amount END ORDER BY loaded_at) AS change
            FROM ledger_raw_typed GROUP BY txn_id
        ) WHERE d IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
    ),
    s_spans AS (
        SELECT *, sum(net) OVER w AS balance, lead(d) OVER w AS next_d FROM s_ledger WINDOW w AS (PARTITION BY user_id ORDER BY d)
    ),
    s_rates AS (
        SELECT "date" AS day, first(rate ORDER BY published_at DESC, rate DESC) AS rate FROM rates
        WHERE "date" IS NOT NULL AND rate IS NOT NULL GROUP BY "date"
    ),
    due AS (
        SELECT user_id, count(*) AS days, sum(round(CAST(balance AS DECIMAL(38, 4)) * rate, 4)) AS amount
        FROM s_spans JOIN s_rates ON day > d + 1 AND day <= coalesce(next_d, DATE '9999-12-31')
        WHERE balance > 100 AND round(CAST(balance AS DECIMAL(38, 4)) * rate, 4) > 0 GROUP BY user_id
    ),
    paid AS (
        SELECT user_id, sum(round(CAST(amount AS DECIMAL(38, 10)), 4)) AS amount FROM posted_payouts GROUP BY user_id
    )
    SELECT coalesce(d.user_id, p.user_id) AS user_id, coalesce(d.days, 0) AS days_due,
        CAST(coalesce(d.amount, 0) AS DECIMAL(28, 4)) AS interest_due, CAST(coalesce(p.amount, 0) AS DECIMAL(28, 4)) AS interest_posted,
        CAST(coalesce(d.amount, 0) - coalesce(p.amount, 0) AS DECIMAL(28, 4)) AS open_amount
    FROM due d FULL OUTER JOIN paid p ON p.user_id = d.user_id
)
