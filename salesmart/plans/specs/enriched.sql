SELECT transaction_id, transaction_ts, transaction_date, year_month,
       customer_id, concat_ws(' ', first_name, last_name) AS customer_name, gender, age,
       buyer.city AS customer_city, buyer.state AS customer_state,
       store_id, store_name, store_type, shop.city AS store_city, shop.state AS store_state, region,
       product_id, product_name, category, subcategory,
       quantity, unit_cost, sale.unit_price, discount_pct, total_amount,
       COLUMNS('^(payment_method|sales_channel|received_at)$')
FROM $1 AS sale
LEFT JOIN ${silver_customers} AS buyer USING (customer_id)
LEFT JOIN ${silver_products} USING (product_id)
LEFT JOIN ${silver_stores} AS shop USING (store_id)
