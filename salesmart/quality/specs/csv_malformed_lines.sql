WITH layouts(source_name, width, integers, doubles) AS (
    VALUES ('transactions', 11, [6], [7, 8, 9]), ('products', 6, [], [5, 6]),
           ('customers', 8, [5], []), ('stores', 7, [], [])
),
headers AS (SELECT file_name, line_text AS first_line FROM raw_csv_lines WHERE line_no = 1)
SELECT file_name, line_no, source_name, line_text, len(fields)::INTEGER AS field_count,
       CASE WHEN line_text = first_line THEN 'repeated_header'
            WHEN field_count < width THEN 'too_few_fields'
            WHEN field_count > width THEN 'too_many_fields'
            WHEN list_count([fields[i] FOR i IN integers || doubles])
                 > list_count([${csv_integer(fields[i])} FOR i IN integers])
                 + list_count([try_cast(fields[i] AS DOUBLE) FOR i IN doubles]) THEN 'bad_number'
       END AS problem
FROM ${csv_records}
JOIN layouts USING (source_name)
LEFT JOIN headers USING (file_name)
WHERE problem IS NOT NULL
