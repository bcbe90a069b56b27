SELECT transaction_id, transaction_ts, ${parsed_timestamp(transaction_ts)} AS sold_at FROM raw_transactions
