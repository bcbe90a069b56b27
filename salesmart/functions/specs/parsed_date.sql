CASE WHEN regexp_matches($1, '^\s*\d{4}((-\d\d?){0,2}\s*$|-\d\d?-\d\d?[ T])')
     THEN try_cast(regexp_extract(regexp_extract($1, '[\d-]+') || '-01-01', '\d+-\d+-\d+') AS DATE)
END
