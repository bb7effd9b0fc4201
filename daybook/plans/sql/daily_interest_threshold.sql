SELECT p.user_id, p.day AS interest_date, CAST(p.sod AS DECIMAL(18, 4)) AS eligible_principal, r.rate,
    CAST(round(CAST(p.sod AS DECIMAL(38, 4)) * r.rate, 4) AS DECIMAL(18, 4)) AS interest_earned
FROM panel p
JOIN rates r ON r."date" = p.day
WHERE p.user_id IS NOT NULL AND p.sod > 50 AND NOT p.moved
  AND round(CAST(p.sod AS DECIMAL(38, 4)) * r.rate, 4) > 0
