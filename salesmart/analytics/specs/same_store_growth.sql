WITH months AS (
    SELECT region, store_id, date_trunc('month', transaction_date) AS first_day, ${revenue} AS revenue
    FROM ${sales_enriched}
    GROUP BY ALL
)
SELECT later.region, strftime(later.first_day, '%Y-%m') AS year_month, count(*) AS store_count,
       sum(later.revenue)::DOUBLE AS revenue, sum(earlier.revenue)::DOUBLE AS prior_year_revenue,
       ${rounded_ratio(100 * sum(later.revenue - earlier.revenue), sum(earlier.revenue))} AS growth_pct
FROM months AS later
JOIN months AS earlier ON earlier.store_id = later.store_id AND earlier.first_day = later.first_day - INTERVAL 1 YEAR
GROUP BY ALL
