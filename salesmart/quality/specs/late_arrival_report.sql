WITH timed AS (
    SELECT received_at AT TIME ZONE 'UTC' AS received, ${parsed_timestamp(transaction_ts)} AS sold,
           date_diff('second', date_trunc('second', sold), date_trunc('second', received)) AS delay
    FROM transaction_updates
)
SELECT received::DATE AS received_date,
       count(*) AS row_count,
       count(*) FILTER (sold::DATE < received::DATE) AS earlier_day_rows,
       count(*) FILTER (sold < date_trunc('month', received)) AS earlier_month_rows,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_seconds,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay_seconds,
       max(delay) AS max_delay_seconds
FROM timed
WHERE sold IS NOT NULL
GROUP BY ALL
