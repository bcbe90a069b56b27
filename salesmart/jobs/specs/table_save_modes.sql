WITH first AS (SELECT count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS units FROM raw_transactions),
second AS (SELECT count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS units FROM transaction_updates)
SELECT 'overwrite' AS save_mode, false AS refused, row_count, 13 AS column_count, units AS quantity_sum FROM second
UNION ALL SELECT 'append', false, sum(row_count)::BIGINT, 11, sum(units)::BIGINT FROM (FROM first UNION ALL FROM second)
UNION ALL SELECT 'ignore', false, row_count, 11, units FROM first
UNION ALL SELECT 'error', true, row_count, 11, units FROM first
