WITH winners AS ${latest_updates(customer_updates, customer_id, changed_at)}
SELECT * FROM ${silver_customers} ANTI JOIN winners USING (customer_id)
UNION ALL BY NAME ${conformed_customers(winners)}
