SELECT raw_date AS "date", raw_rate AS rate, published_at, reason FROM (
    SELECT r."date" AS raw_date, r.rate AS raw_rate, r.published_at,
        try_cast(p.y || '-' || lpad(p.mo, 2, '0') || '-' || lpad(p.d, 2, '0') AS DATE) AS d,
        try_cast(trim(r.rate) AS DECIMAL(10, 8)) AS v
    FROM (SELECT *, regexp_extract("date", '^\s*(\d{4})-(\d{1,2})-(\d{1,2})', ['y', 'mo', 'd']) AS p FROM cdi_rates) r
) x, LATERAL (
    SELECT 'bad_date' AS reason WHERE x.d IS NULL
    UNION ALL SELECT 'bad_rate' WHERE x.v IS NULL
    UNION ALL SELECT 'non_positive_rate' WHERE x.v <= 0
) reasons
