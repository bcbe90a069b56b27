SELECT 'raw_$1' AS table_name, $2 AS record_id,
       CASE WHEN $2 IS NULL THEN 'missing_id' WHEN copy_no > 1 THEN 'duplicate' ELSE 'bad_price' END AS reason,
       count(*) AS row_count
FROM ${numbered_copies(raw_$1, $2)}
WHERE $2 IS NULL OR copy_no > 1 OR $2 NOT IN (SELECT $2 FROM ${silver_$1})
GROUP BY ALL
