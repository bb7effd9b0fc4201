SELECT payout_id, user_id, interest_date, posted_at, lag_seconds,
    -- the lag at the rank that so many percent of the day's rows reach, rounded up
    max(CASE WHEN place = (n * 50 + 99) // 100 THEN lag_seconds END) OVER d AS day_p50,
    max(CASE WHEN place = (n * 90 + 99) // 100 THEN lag_seconds END) OVER d AS day_p90,
    max(CASE WHEN place = (n * 99 + 99) // 100 THEN lag_seconds END) OVER d AS day_p99
FROM (
    SELECT *, row_number() OVER (PARTITION BY interest_date ORDER BY lag_seconds) AS place,
        count(*) OVER (PARTITION BY interest_date) AS n
    FROM (
        SELECT payout_id, user_id, CAST("timestamp" AS DATE) AS interest_date, posted_at,
            CAST(epoch_us(posted_at) - epoch_us(CAST(CAST("timestamp" AS DATE) AS TIMESTAMP) + INTERVAL '23:59:59')
                 AS DECIMAL(18, 0)) * CAST(0.000001 AS DECIMAL(7, 6)) AS lag_seconds
        FROM posted_payouts
    )
)
WINDOW d AS (PARTITION BY interest_date)
