WITH cells AS (
    SELECT gender, (10 * floor(age / 10))::INTEGER AS age_decade, category,
           count(DISTINCT customer_id) AS customer_count, count(*) AS orders_count,
           ${revenue} AS own, sum(own) OVER (PARTITION BY gender, age_decade) AS total
    FROM ${sales_enriched}
    GROUP BY gender, age_decade, category
)
SELECT * EXCLUDE (own, total), own::DOUBLE AS revenue, ${rounded_ratio(100 * own, total)} AS spend_share_pct
FROM cells
