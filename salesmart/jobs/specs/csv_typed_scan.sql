SELECT fields[1] AS transaction_id, fields[2] AS transaction_ts,
       fields[3] AS customer_id, fields[4] AS store_id, fields[5] AS product_id,
       ${csv_integer(fields[6])} AS quantity,
       try_cast(fields[7] AS DOUBLE) AS unit_price,
       try_cast(fields[8] AS DOUBLE) AS discount_pct,
       try_cast(fields[9] AS DOUBLE) AS total_amount,
       fields[10] AS payment_method, fields[11] AS sales_channel
FROM ${csv_records}
WHERE source_name = 'transactions'
