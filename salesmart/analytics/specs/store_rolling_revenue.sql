WITH days AS ${store_days},
calendar AS (
    SELECT store_id,
           unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE
               AS transaction_date
    FROM days
    GROUP BY store_id
),
series AS (
    SELECT store_id, transaction_date AS calendar_date, coalesce(revenue, 0) AS revenue
    FROM calendar LEFT JOIN days USING (store_id, transaction_date)
)
SELECT store_id, calendar_date, revenue::DOUBLE AS daily_revenue,
       sum(revenue) OVER (store RANGE INTERVAL 6 DAYS PRECEDING)::DOUBLE AS revenue_7d,
       sum(revenue) OVER (store RANGE INTERVAL 27 DAYS PRECEDING)::DOUBLE AS revenue_28d,
       sum(revenue) OVER (PARTITION BY store_id, year(calendar_date) ORDER BY calendar_date)::DOUBLE AS revenue_ytd
FROM series
WINDOW store AS (PARTITION BY store_id ORDER BY calendar_date)
