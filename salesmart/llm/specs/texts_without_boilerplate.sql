WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
),
judged AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 5 AS goes
    FROM (SELECT *, regexp_replace(line, '^[\t-\r ]+|[\t-\r ]+\z', '', 'g') AS content FROM lines)
),
cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT goes), '') AS text,
           count(*) FILTER (goes) AS removed
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(removed, 0)::INTEGER AS n_removed_lines
FROM documents
LEFT JOIN cleaned USING (doc_id)
