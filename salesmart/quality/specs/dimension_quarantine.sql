SELECT * FROM ${rejections_of(products, product_id)}
UNION ALL ${rejections_of(customers, customer_id)}
UNION ALL ${rejections_of(stores, store_id)}
