SELECT store_id, year_month,
       row_number() OVER (PARTITION BY store_id, year_month ORDER BY ${revenue} DESC, product_id)::INTEGER AS place,
       product_id, product_name, ${revenue}::DOUBLE AS revenue, sum(quantity)::BIGINT AS units_sold
FROM ${sales_enriched}
GROUP BY store_id, year_month, product_id, product_name
QUALIFY place <= 10
