SELECT * FROM ${top_selling_products} ORDER BY sales_rank, product_id LIMIT 10
