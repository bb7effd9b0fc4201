SELECT transaction_type, count(*) AS rows, coalesce(transaction_type = 'withdrawal', false) AS is_debit,
    CAST(sum(amount) AS DECIMAL(28, 4)) AS total_amount, count(*) FILTER (WHERE amount IS NULL) AS null_amounts
FROM ledger GROUP BY transaction_type
