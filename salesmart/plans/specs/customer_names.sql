SELECT customer_id, customer_name FROM ${customer_details}
