CAST($1 AS DECIMAL(24, 2))
