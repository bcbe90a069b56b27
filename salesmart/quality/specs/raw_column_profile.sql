WITH cells AS (SELECT *, ${is_numeric_column} AS is_number, try_cast(raw_value AS DOUBLE) AS number FROM ${raw_cells})
SELECT table_name, column_name,
       count(*) FILTER (is_cell) AS row_count,
       row_count - count(raw_value) AS null_count,
       if(is_number, count(DISTINCT number), count(DISTINCT raw_value)) AS distinct_count,
       if(is_number, NULL, count(*) FILTER (regexp_full_match(raw_value, '[\t-\r ]*'))) AS blank_count,
       max(length(raw_value)) FILTER (NOT is_number)::INTEGER AS max_length,
       min(number) FILTER (is_number AND isfinite(number)) AS min_value,
       max(number) FILTER (is_number AND isfinite(number)) AS max_value
FROM cells
GROUP BY table_name, column_name, is_number
