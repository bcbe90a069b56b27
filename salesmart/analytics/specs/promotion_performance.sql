WITH winners AS ${latest_updates(transaction_updates, transaction_id, received_at)},
sales AS (SELECT * REPLACE (upper(${tidy_spaces(promo_code)}) AS promo_code) FROM ${conformed_transactions(winners)})
SELECT promo_code, count(*) AS orders_count, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM ${silver_transactions}))
           AS new_customers,
       ${revenue}::DOUBLE AS revenue,
       (round(sum(quantity * ${as_written(unit_price)}), 2) - ${revenue})::DOUBLE AS given_away,
       ${average_order} AS avg_order_value
FROM sales
GROUP BY promo_code
