SELECT *, dense_rank() OVER (ORDER BY units_sold DESC) AS units_rank FROM ${product_units}
