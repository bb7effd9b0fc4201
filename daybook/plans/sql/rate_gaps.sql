SELECT c.day,
    CASE WHEN s.rows IS NULL THEN 'no_row' WHEN s.rates = 0 THEN 'null_rate' ELSE 'non_positive' END AS reason
FROM cal c
LEFT JOIN (
    SELECT "date", count(*) AS rows, count(rate) AS rates, count(*) FILTER (WHERE rate > 0) AS positive
    FROM rates WHERE "date" IS NOT NULL GROUP BY "date"
) s ON s."date" = c.day
WHERE coalesce(s.positive, 0) = 0
