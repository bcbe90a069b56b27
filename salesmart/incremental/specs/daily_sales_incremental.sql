WITH sales AS ${transactions_upsert}
SELECT *, transaction_date IN (SELECT transaction_date FROM ${touched_periods}) AS refreshed
FROM ${days_of(sales)}
