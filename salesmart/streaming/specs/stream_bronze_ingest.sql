SELECT file_name, count(*) AS row_count, count(*) - count(fields[1]) AS missing_ids,
       coalesce(sum(${csv_integer(fields[6])}), 0)::BIGINT AS quantity_sum
FROM ${csv_records}
WHERE source_name = 'transactions'
GROUP BY file_name
