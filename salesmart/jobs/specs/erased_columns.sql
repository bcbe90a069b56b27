SELECT '$1' AS layer, '$2' AS table_name, column_name, row_count, erased_rows, row_count - filled AS null_count
FROM (
    UNPIVOT (
        SELECT count(*) AS row_count, count(erased) AS erased_rows,
               count(COLUMNS('^((first|last|customer)_name|gender|age|(customer_)?(city|state)|signup_date)$'))
                   FILTER (erased IS NULL)
        FROM $3 LEFT JOIN expired USING (customer_id)
    )
    ON COLUMNS(* EXCLUDE (row_count, erased_rows)) INTO NAME column_name VALUE filled
)
