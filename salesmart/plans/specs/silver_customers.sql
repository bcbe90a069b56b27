WITH chosen AS ${least_copies(raw_customers, customer_id)}
SELECT * FROM ${conformed_customers(chosen)}
