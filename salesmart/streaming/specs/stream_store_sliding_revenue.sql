WITH placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, transaction_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ${silver_transactions}
)
SELECT store_id, window_start, window_start + INTERVAL 60 MINUTES AS window_end,
       count(*) AS orders_count, ${revenue}::DOUBLE AS revenue
FROM placed
GROUP BY ALL
