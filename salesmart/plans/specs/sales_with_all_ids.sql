SELECT * FROM raw_transactions WHERE COLUMNS('_id$') IS NOT NULL
