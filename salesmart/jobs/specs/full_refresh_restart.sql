WITH delivered AS (SELECT * EXCLUDE (promo_code, received_at) FROM ${table_schema_merge})
SELECT * FROM (WITH raw_transactions AS (SELECT * FROM delivered) SELECT * FROM ${lake_totals})
