SELECT store_id, isodow(transaction_ts)::INTEGER AS day_of_week, hour(transaction_ts)::INTEGER AS hour_of_day,
       count(*) AS orders_count, count(DISTINCT (customer_id, transaction_ts)) AS checkouts,
       ${revenue}::DOUBLE AS revenue,
       row_number() OVER (PARTITION BY store_id ORDER BY checkouts DESC, day_of_week, hour_of_day) = 1 AS is_peak
FROM ${silver_transactions}
GROUP BY store_id, day_of_week, hour_of_day
