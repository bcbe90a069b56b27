SELECT product_id, product_name, category,
       sum(quantity)::BIGINT AS units_sold,
       ${revenue}::DOUBLE AS total_revenue,
       count(*) AS orders_count,
       dense_rank() OVER (ORDER BY total_revenue DESC)::INTEGER AS sales_rank
FROM ${sales_enriched}
GROUP BY product_id, product_name, category
