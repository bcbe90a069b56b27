WITH chosen AS ${least_copies(raw_products, product_id)}
SELECT * FROM ${conformed_products(chosen)}
