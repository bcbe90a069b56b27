SELECT *, transaction_ts::DATE AS transaction_date, strftime(transaction_ts, '%Y-%m') AS year_month
FROM (
    SELECT * REPLACE (
        ${parsed_timestamp(transaction_ts)} AS transaction_ts,
        ${repaired_total} AS total_amount,
        ${title_case(payment_method)} AS payment_method,
        ${title_case(sales_channel)} AS sales_channel
    )
    FROM ${with_sale_defaults($1)}
)
WHERE COLUMNS('_id$') IS NOT NULL AND transaction_ts IS NOT NULL AND quantity > 0 AND unit_price > 0
