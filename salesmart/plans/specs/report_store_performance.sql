SELECT * EXCLUDE (store_type, store_city, store_state)
FROM ${store_sales_summary}
ORDER BY total_sales DESC, store_id
