SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, transaction_ts) AS basket, product_id
FROM ${silver_transactions}
