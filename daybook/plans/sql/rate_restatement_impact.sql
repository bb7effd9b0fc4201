SELECT r.rate_date, r.first_rate, r.latest_rate, count(e.user_id) AS eligible_users,
    CAST(coalesce(sum(CASE WHEN round(e.p * r.first_rate, 4) > 0 THEN round(e.p * r.first_rate, 4) END), 0)
         AS DECIMAL(28, 4)) AS first_interest,
    CAST(coalesce(sum(CASE WHEN round(e.p * r.latest_rate, 4) > 0 THEN round(e.p * r.latest_rate, 4) END), 0)
         AS DECIMAL(28, 4)) AS latest_interest,
    CAST(latest_interest - first_interest AS DECIMAL(28, 4)) AS delta
FROM (
    SELECT "date" AS rate_date, first(rate ORDER BY published_at, rate DESC) AS first_rate,
        first(rate ORDER BY published_at DESC, rate DESC) AS latest_rate
    FROM rates WHERE "date" IS NOT NULL AND rate IS NOT NULL
    GROUP BY "date" HAVING count(DISTINCT published_at) > 1
) r
LEFT JOIN (
    SELECT user_id, interest_date, CAST(eligible_principal AS DECIMAL(38, 4)) AS p FROM eligibility
    WHERE eligible_principal > 0 AND user_id IS NOT NULL
) e ON e.interest_date = r.rate_date
GROUP BY r.rate_date, r.first_rate, r.latest_rate
