SELECT transaction_id, customer_id, customer_name, gender, age, customer_city, customer_state
FROM ${sales_enriched}
