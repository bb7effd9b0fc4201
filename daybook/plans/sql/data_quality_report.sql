SELECT * FROM (VALUES
    ('ledger_rows', (SELECT count(*) FROM wallet_txns)),
    ('ledger_bad_timestamp', (SELECT count(*) FROM ledger_raw_typed WHERE ts IS NULL)),
    ('ledger_null_amount', (SELECT count(*) FROM ledger WHERE amount IS NULL)),
    ('ledger_null_user', (SELECT count(*) FROM ledger WHERE user_id IS NULL)),
    ('ledger_other_type', (SELECT count(*) FROM ledger
                           WHERE transaction_type IS NULL OR transaction_type NOT IN ('deposit', 'withdrawal'))),
    ('ledger_repeated_txn_id', (SELECT count(*) - count(DISTINCT txn_id) FROM wallet_txns)),
    ('rate_rows', (SELECT count(*) FROM cdi_rates)),
    ('rate_null_date', (SELECT count(*) FROM rates WHERE "date" IS NULL)),
    ('rate_null_rate', (SELECT count(*) FROM rates WHERE rate IS NULL)),
    ('rate_non_positive', (SELECT count(*) FROM rates WHERE rate <= 0)),
    ('rate_repeated_dates', (SELECT count(*) FROM (SELECT "date" FROM rates WHERE "date" IS NOT NULL
                                                    GROUP BY "date" HAVING count(*) > 1))),
    ('days_without_rate', (SELECT count(*) FROM cal c WHERE NOT EXISTS (
        SELECT 1 FROM rates r WHERE r."date" = c.day AND r.rate IS NOT NULL))),
    ('negative_balance_days', (SELECT count(*) FROM grid WHERE user_id IS NOT NULL AND eod < 0))
) AS t("check", value)
