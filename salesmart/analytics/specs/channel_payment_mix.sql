WITH mix AS (
    SELECT year_month, sales_channel, payment_method, count(*) AS orders_count,
           ${revenue} AS own, sum(own) OVER (PARTITION BY year_month) AS total
    FROM ${silver_transactions}
    GROUP BY year_month, sales_channel, payment_method
)
SELECT * EXCLUDE (own, total), own::DOUBLE AS revenue, ${rounded_ratio(100 * own, total)} AS revenue_share_pct
FROM mix
