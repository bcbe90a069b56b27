SELECT year_month, category, ${revenue}::DOUBLE AS category_revenue, sum(quantity)::BIGINT AS units_sold
FROM ${sales_enriched}
GROUP BY ALL
ORDER BY year_month, category_revenue DESC, category NULLS LAST
