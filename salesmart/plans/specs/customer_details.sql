SELECT customer_id, concat_ws(' ', first_name, last_name) AS customer_name, gender, age,
       city AS customer_city, state AS customer_state
FROM ${silver_customers}
