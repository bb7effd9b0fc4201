SELECT user_id, CAST("timestamp" AS DATE) AS interest_date, count(*) AS rows, sum(amount) AS total_amount,
    min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at
FROM posted_payouts GROUP BY ALL HAVING count(*) > 1
