SELECT * FROM ${product_units} ORDER BY units_sold DESC, product_id LIMIT 10
