SELECT product_id, product_name, ${title_case(product_name)} AS titled_name FROM raw_products
