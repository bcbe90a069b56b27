SELECT year_month,
       count(*) AS row_count,
       ${revenue}::DOUBLE AS revenue,
       count(*) FILTER (product_id NOT IN (SELECT product_id FROM ${silver_products})) AS unmatched_products,
       year_month IN (SELECT year_month FROM ${touched_periods}) AS rewritten
FROM ${transactions_upsert}
GROUP BY year_month
