SELECT user_id, "timestamp", count(*) AS rows, count(DISTINCT txn_id) AS distinct_txn_ids,
    CAST(coalesce(sum(change), 0) AS DECIMAL(18, 4)) AS net_amount
FROM signed GROUP BY user_id, "timestamp" HAVING count(*) > 1
