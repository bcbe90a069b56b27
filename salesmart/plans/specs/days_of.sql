SELECT transaction_date,
       count(*) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       sum(quantity)::BIGINT AS items_sold,
       ${revenue}::DOUBLE AS daily_revenue,
       ${average_order} AS average_order_value
FROM $1
GROUP BY transaction_date
