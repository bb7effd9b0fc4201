SELECT * FROM (VALUES
    ('wallet_history', (SELECT count(*) FROM ledger)),
    ('daily_eod_balances', (SELECT count(*) FROM grid)),
    ('daily_interest_calculated', (SELECT count(*) FROM interest)),
    ('interest_payouts', (SELECT count(*) FROM interest))
) AS t(table_name, row_count)
