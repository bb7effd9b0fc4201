SELECT coalesce(c.user_id, p.user_id) AS user_id, coalesce(c.d, p.d) AS interest_date,
    CAST(c.amount AS DECIMAL(18, 4)) AS computed_amount, CAST(p.amount AS DECIMAL(18, 4)) AS posted_amount,
    coalesce(p.rows, 0) AS posted_rows,
    CASE WHEN p.amount IS NULL THEN 'missing' WHEN c.amount IS NULL THEN 'unexpected'
         WHEN c.amount <> p.amount THEN 'mismatch' ELSE 'match' END AS status
FROM (SELECT user_id, interest_date AS d, sum(CAST(interest_earned AS DECIMAL(18, 4))) AS amount
      FROM interest GROUP BY ALL) c
FULL OUTER JOIN (SELECT user_id, CAST("timestamp" AS DATE) AS d, sum(CAST(amount AS DECIMAL(18, 4))) AS amount,
                        count(*) AS rows
                 FROM posted_payouts GROUP BY ALL) p
  ON p.user_id = c.user_id AND p.d = c.d
