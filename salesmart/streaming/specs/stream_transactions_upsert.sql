SELECT * FROM ${transactions_upsert}
