SELECT * FROM raw_transactions WHERE ${parsed_timestamp(transaction_ts)} IS NOT NULL
