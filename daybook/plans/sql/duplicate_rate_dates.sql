SELECT "date", count(*) AS rows, count(DISTINCT rate) AS distinct_rates, min(rate) AS min_rate, max(rate) AS max_rate
FROM rates WHERE "date" IS NOT NULL GROUP BY "date" HAVING count(*) > 1
