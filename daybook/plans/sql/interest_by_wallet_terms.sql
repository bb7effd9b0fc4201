SELECT p.user_id, p.day AS interest_date, t.tier, CAST(p.sod AS DECIMAL(18, 4)) AS eligible_principal, r.rate,
    CAST(round(CAST(p.sod AS DECIMAL(38, 4)) * r.rate, 4) AS DECIMAL(18, 4)) AS interest_earned
FROM panel p
JOIN rates r ON r."date" = p.day
-- the state after the last change at or before the payout time
ASOF JOIN (
    SELECT * FROM wallet_changes WHERE user_id IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY user_id, changed_at)
) t ON t.user_id = p.user_id AND t.changed_at <= CAST(p.day AS TIMESTAMP) + INTERVAL '23:59:59'
WHERE t.status = 'open' AND NOT p.moved AND p.sod > CASE t.tier WHEN 'plus' THEN 50 WHEN 'premium' THEN 0 ELSE 100 END
    AND round(CAST(p.sod AS DECIMAL(38, 4)) * r.rate, 4) > 0
