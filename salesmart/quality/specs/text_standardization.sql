SELECT table_name, column_name, raw_value,
       if(column_name = 'state', upper(${tidy_spaces(raw_value)}), ${title_case(raw_value)}) AS standard_value,
       count(*) AS row_count
FROM ${raw_cells}
WHERE raw_value IS NOT NULL AND NOT ${is_numeric_column} AND NOT regexp_matches(column_name, '_(id|ts|date)$')
GROUP BY table_name, column_name, raw_value
