-- Typed ledger and rates in DuckDB, following the same reading rules as the Spark typing:
-- time and day from a leading yyyy-M-d[ H:m:s] prefix, amounts as decimal(18,4), rates as decimal(10,8).
ledger_parts AS (
    SELECT *,
        regexp_extract("timestamp", '^\s*(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})',
                       ['y', 'mo', 'd', 'h', 'mi', 's']) AS p
    FROM wallet_txns
),
ledger_raw_typed AS (
    SELECT txn_id, user_id, "timestamp" AS raw_timestamp, transaction_type, amount AS raw_amount, loaded_at,
        try_cast(p.y || '-' || lpad(p.mo, 2, '0') || '-' || lpad(p.d, 2, '0') || ' ' || lpad(p.h, 2, '0') || ':'
                 || lpad(p.mi, 2, '0') || ':' || lpad(p.s, 2, '0') AS TIMESTAMP) AS ts,
        try_cast(trim(amount) AS DECIMAL(18, 4)) AS typed_amount
    FROM ledger_parts
),
ledger AS (
    SELECT txn_id, user_id, ts AS "timestamp", transaction_type, typed_amount AS amount,
        CAST(ts AS DATE) AS transaction_date, loaded_at
    FROM ledger_raw_typed
    WHERE ts IS NOT NULL
),
rate_parts AS (
    SELECT *, regexp_extract("date", '^\s*(\d{4})-(\d{1,2})-(\d{1,2})', ['y', 'mo', 'd']) AS p
    FROM cdi_rates
),
rates AS (
    SELECT try_cast(p.y || '-' || lpad(p.mo, 2, '0') || '-' || lpad(p.d, 2, '0') AS DATE) AS "date",
        try_cast(trim(rate) AS DECIMAL(10, 8)) AS rate, published_at
    FROM rate_parts
),
bounds AS (
    SELECT min(d) AS first_day, max(d) AS last_day
    FROM (SELECT transaction_date AS d FROM ledger UNION ALL SELECT "date" FROM rates WHERE "date" IS NOT NULL)
),
cal AS (
    SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds
),
users AS (SELECT DISTINCT user_id FROM ledger),
signed AS (
    SELECT *, CASE WHEN transaction_type = 'withdrawal' THEN -amount ELSE amount END AS change FROM ledger
),
daily AS (
    SELECT user_id, transaction_date AS d, sum(change) AS net FROM signed GROUP BY user_id, transaction_date
),
active AS (SELECT DISTINCT user_id, transaction_date AS d FROM ledger),
grid AS (
    SELECT u.user_id, c.day,
        sum(coalesce(x.net, 0)) OVER (PARTITION BY u.user_id ORDER BY c.day) AS eod
    FROM users u CROSS JOIN cal c
    LEFT JOIN daily x ON x.user_id = u.user_id AND x.d = c.day
),
panel AS (
    SELECT g.user_id, g.day, g.eod,
        coalesce(lag(g.eod) OVER (PARTITION BY g.user_id ORDER BY g.day), 0) AS sod,
        a.user_id IS NOT NULL AS moved
    FROM grid g
    LEFT JOIN active a ON a.user_id = g.user_id AND a.d = g.day - INTERVAL 1 DAY
),
eligibility AS (
    SELECT user_id, day AS interest_date,
        CASE WHEN sod > 100 AND NOT moved THEN sod ELSE 0 END AS eligible_principal,
        sod AS balance_sod, moved AS had_transactions_on_prev_day
    FROM panel
),
interest AS (
    SELECT e.user_id, e.interest_date, e.eligible_principal, r.rate,
        round(CAST(e.eligible_principal AS DECIMAL(38, 4)) * r.rate, 4) AS interest_earned
    FROM eligibility e JOIN rates r ON r."date" = e.interest_date
    WHERE e.eligible_principal > 0 AND round(CAST(e.eligible_principal AS DECIMAL(38, 4)) * r.rate, 4) > 0
)
