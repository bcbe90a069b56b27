SELECT transaction_id, customer_id, transaction_ts,
       row_number() OVER history AS order_no,
       (transaction_date - lag(transaction_date) OVER history)::INTEGER AS days_since_previous,
       (sum(${exact(total_amount)}) OVER history)::DOUBLE AS running_spend,
       row_number() OVER (PARTITION BY customer_id, product_id ORDER BY transaction_ts, transaction_id) > 1
           AS is_repeat_product
FROM ${silver_transactions}
WINDOW history AS (PARTITION BY customer_id ORDER BY transaction_ts, transaction_id)
