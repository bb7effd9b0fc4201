SELECT r.input, r.column_name, c.data_type IS NOT NULL AS present,
    CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date'
        ELSE lower(c.data_type) END AS found_type
FROM (VALUES ('transactions', 'wallet_txns', 'user_id'), ('transactions', 'wallet_txns', 'timestamp'),
             ('transactions', 'wallet_txns', 'transaction_type'), ('transactions', 'wallet_txns', 'amount'),
             ('rates', 'cdi_rates', 'date'), ('rates', 'cdi_rates', 'rate')) AS r(input, table_name, column_name)
LEFT JOIN information_schema.columns c ON c.table_name = r.table_name AND c.column_name = r.column_name
