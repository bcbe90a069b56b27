-- The least row of each non-null key. Rows compare column by column, with nulls last.
SELECT unnest(min(copy)) FROM $1 AS copy WHERE $2 IS NOT NULL GROUP BY $2
