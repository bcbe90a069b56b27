SELECT * FROM raw_transactions UNION ALL BY NAME ${overwritten_transactions}
