WITH paused AS (
    SELECT *, transaction_ts > lag(transaction_ts) OVER timeline + INTERVAL 30 MINUTES AS after_pause
    FROM ${silver_transactions}
    WINDOW timeline AS (PARTITION BY customer_id, store_id ORDER BY transaction_ts)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id, store_id ORDER BY transaction_ts) AS visit
    FROM paused
)
SELECT customer_id, store_id, min(transaction_ts) AS visit_start, max(transaction_ts) AS visit_end,
       count(*) AS orders_count, count(DISTINCT product_id) AS product_count,
       sum(quantity)::BIGINT AS items_sold, ${revenue}::DOUBLE AS revenue
FROM numbered
GROUP BY customer_id, store_id, visit
