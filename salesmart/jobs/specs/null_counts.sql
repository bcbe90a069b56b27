SELECT '$1' AS table_name, column_name, row_count, row_count - filled AS null_count
FROM (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM (SELECT *, 0 AS ingestion_timestamp FROM $2))
    ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled
)
