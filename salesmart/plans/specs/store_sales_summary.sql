SELECT store_id, store_name, store_type, region, store_city, store_state,
       count(*) AS orders_count,
       ${revenue}::DOUBLE AS total_sales,
       sum(quantity)::BIGINT AS items_sold,
       count(DISTINCT customer_id) AS customer_count,
       ${average_order} AS avg_order_value
FROM ${sales_enriched}
GROUP BY ALL
