SELECT customer_id, signup_date, ${parsed_date(signup_date)} AS signed_up_on FROM raw_customers
