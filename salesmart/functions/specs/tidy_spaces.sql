regexp_replace(trim($1, ' '), '[\t-\r ]+', ' ', 'g')
