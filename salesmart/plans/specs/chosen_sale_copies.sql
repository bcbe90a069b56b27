SELECT * FROM ${least_copies(raw_transactions, transaction_id)}
