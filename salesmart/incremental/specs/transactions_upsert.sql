WITH winners AS ${latest_updates(transaction_updates, transaction_id, received_at)}
SELECT * FROM ${silver_transactions} ANTI JOIN winners USING (transaction_id)
UNION ALL BY NAME
SELECT * EXCLUDE promo_code FROM ${conformed_transactions(winners)}
