SELECT product_id, product_name, ${tidy_spaces(product_name)} AS tidy_name FROM raw_products
