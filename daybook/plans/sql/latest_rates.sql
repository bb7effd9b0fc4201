SELECT "date", rate, published_at FROM rates
WHERE "date" IS NOT NULL AND rate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "date" ORDER BY published_at DESC, rate DESC) = 1
