SELECT customer_id, customer_name, gender, age,
       count(*) AS orders_count,
       ${revenue}::DOUBLE AS total_spent,
       ${average_order} AS avg_order_value,
       max(transaction_date) AS last_purchase_date,
       count(DISTINCT product_id) AS unique_products_purchased
FROM ${sales_enriched}
GROUP BY ALL
