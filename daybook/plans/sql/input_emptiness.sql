SELECT 'transactions' AS input, (SELECT count(*) FROM ledger) = 0 AS is_empty
UNION ALL
SELECT 'rates', (SELECT count(*) FROM rates) = 0
