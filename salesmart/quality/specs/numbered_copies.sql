SELECT *, row_number() OVER (PARTITION BY $2 ORDER BY copy) AS copy_no FROM $1 AS copy
