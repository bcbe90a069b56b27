WITH months AS (
    SELECT year_month, ${revenue} AS revenue, lag(revenue) OVER (ORDER BY year_month) AS earlier
    FROM ${silver_transactions}
    GROUP BY year_month
)
SELECT year_month,
       revenue::DOUBLE AS monthly_revenue,
       earlier::DOUBLE AS previous_month_revenue,
       ${rounded_ratio(100 * (revenue - earlier), earlier)} AS revenue_growth_pct
FROM months
