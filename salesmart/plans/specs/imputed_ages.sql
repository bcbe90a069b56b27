SELECT customer_id, age FROM ${conformed_customers(raw_customers)}
