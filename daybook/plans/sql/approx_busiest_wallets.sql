SELECT user_id, count(*) AS est_rows FROM ledger WHERE user_id IS NOT NULL GROUP BY user_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ledger WHERE user_id IS NOT NULL)
