SELECT payout_id, user_id, "timestamp", transaction_type, CAST(amount AS DECIMAL(18, 4)) AS amount, 'posted' AS source
FROM posted_payouts p
WHERE NOT EXISTS (SELECT 1 FROM interest i WHERE i.user_id = p.user_id AND i.interest_date = CAST(p."timestamp" AS DATE))
UNION ALL
SELECT NULL, user_id, CAST(interest_date AS TIMESTAMP) + INTERVAL '23:59:59', 'interest_deposit',
    CAST(interest_earned AS DECIMAL(18, 4)), 'computed'
FROM interest
