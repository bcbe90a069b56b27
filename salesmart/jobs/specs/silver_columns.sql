WITH clean AS ${silver_$1}
SELECT table_name, column_name, (SELECT count(*) FROM raw_$1) AS bronze_rows, row_count, null_count
FROM ${null_counts($1, clean)}
