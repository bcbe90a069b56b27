-- The least row among each non-null key's latest ones.
WITH newest AS (SELECT * FROM $1 QUALIFY $3 = max($3) OVER (PARTITION BY $2))
SELECT * REPLACE ($3 AT TIME ZONE 'UTC' AS $3) FROM ${least_copies(newest, $2)}
