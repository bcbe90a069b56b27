CASE
    WHEN regexp_full_match($1, '\s*\d{4}(-\d\d?(-\d\d?([ T]([01]?\d|2[0-3])(:\d\d?(:\d\d?)?)?)?)?)?\s*')
    THEN try_cast(
        regexp_extract($1, '\S.*\S')
        || ['-01-01', '-01', '', ':00:00', ':00', ''][len(regexp_extract_all($1, '\d+'))] AS TIMESTAMP
    )
    WHEN regexp_full_match($1, '\s*\d{4}-\d\d?-\d\d?[ T]([01]?\d|2[0-3]):\d\d?:\d\d?\.\d*\s*')
    THEN try_cast($1 AS TIMESTAMP)
    WHEN regexp_matches($1, '^\s*\d{4}-\d\d?-\d\d?[ T]([01]?\d|2[0-3]):\d\d?:\d\d?')
    THEN try(CAST($1 AS TIMESTAMPTZ)) AT TIME ZONE 'UTC'
END
