SELECT customer_id, gender, city, state FROM ${conformed_customers(raw_customers)}
