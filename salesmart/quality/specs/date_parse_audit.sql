WITH parsed AS (
    SELECT *, if(column_name = 'transaction_ts', ${parsed_timestamp(raw_value)}, ${parsed_date(raw_value)}) AS moment
    FROM ${raw_cells}
    WHERE is_cell AND column_name IN ('transaction_ts', 'signup_date', 'open_date')
)
SELECT column_name,
       CASE WHEN raw_value IS NULL THEN 'missing' WHEN moment IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
       strftime(moment, '%Y-%m') AS year_month,
       count(*) AS row_count, min(moment) AS earliest, max(moment) AS latest
FROM parsed
GROUP BY ALL
