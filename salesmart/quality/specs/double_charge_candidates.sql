SELECT transaction_id, transaction_ts,
       lag(transaction_id) OVER charges AS previous_transaction_id,
       lag(transaction_ts) OVER charges AS previous_ts,
       customer_id, store_id, product_id, total_amount
FROM ${silver_transactions}
WINDOW charges AS (
    PARTITION BY customer_id, store_id, product_id, quantity, total_amount ORDER BY transaction_ts, transaction_id
)
QUALIFY transaction_ts <= previous_ts + INTERVAL 120 SECONDS
