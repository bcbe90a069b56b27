-- One row per cell of a raw table with its value as text, and one that is no cell for each column.
SELECT '$1' AS table_name, column_name, raw_value, is_cell
FROM (SELECT COLUMNS(*)::VARCHAR, true AS is_cell FROM $1 UNION ALL BY NAME SELECT false AS is_cell)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE is_cell)))
