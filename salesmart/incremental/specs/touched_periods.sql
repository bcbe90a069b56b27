SELECT transaction_date, year_month
FROM (${silver_transactions} UNION ALL BY NAME ${transactions_upsert})
SEMI JOIN transaction_updates USING (transaction_id)
