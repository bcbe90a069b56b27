-- Every line that gives a row, with its fields unquoted and empty ones null.
SELECT *,
       [
           nullif(if(field[1] = '"', replace(field[2:-2], '\"', '"'), field), '')
           FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1)
       ] AS fields
FROM raw_csv_lines
WHERE line_no > 1 AND regexp_matches(line_text, '\S')
