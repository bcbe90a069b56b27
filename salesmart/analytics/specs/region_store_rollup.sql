SELECT CASE grouping(region, store_state, store_id)
           WHEN 0 THEN 'store' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'total'
       END AS rollup_level,
       region, store_state, store_id,
       count(*) AS orders_count, sum(quantity)::BIGINT AS items_sold, ${revenue}::DOUBLE AS revenue,
       count(DISTINCT customer_id) AS customer_count
FROM ${sales_enriched}
GROUP BY ROLLUP (region, store_state, store_id)
HAVING count(*) > 0
