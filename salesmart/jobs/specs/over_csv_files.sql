-- Another result, computed from the archived CSV files in place of the raw tables.
WITH raw_transactions AS ${csv_typed_scan},
raw_products AS (
    SELECT fields[1] AS product_id, fields[2] AS product_name, fields[3] AS category, fields[4] AS subcategory,
           try_cast(fields[5] AS DOUBLE) AS unit_cost, try_cast(fields[6] AS DOUBLE) AS unit_price
    FROM ${csv_records}
    WHERE source_name = 'products'
),
raw_customers AS (
    SELECT fields[1] AS customer_id, fields[2] AS first_name, fields[3] AS last_name, fields[4] AS gender,
           ${csv_integer(fields[5])} AS age, fields[6] AS city, fields[7] AS state, fields[8] AS signup_date
    FROM ${csv_records}
    WHERE source_name = 'customers'
),
raw_stores AS (
    SELECT fields[1] AS store_id, fields[2] AS store_name, fields[3] AS store_type,
           fields[4] AS city, fields[5] AS state, fields[6] AS region, fields[7] AS open_date
    FROM ${csv_records}
    WHERE source_name = 'stores'
)
SELECT * FROM ${$1}
