SELECT customer_id, state, upper(${tidy_spaces(state)}) AS state_code FROM raw_customers
