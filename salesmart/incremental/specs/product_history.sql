WITH chosen AS (
    SELECT unnest(min(copy)) FROM product_updates AS copy WHERE product_id IS NOT NULL GROUP BY product_id, changed_at
),
states AS (
    SELECT *, NULL::TIMESTAMP AS valid_from FROM ${silver_products}
    UNION ALL SELECT * REPLACE (changed_at AT TIME ZONE 'UTC' AS changed_at) FROM ${conformed_products(chosen)}
),
versions AS (
    SELECT *, (product_name, category, subcategory, unit_cost, unit_price) AS state
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
SELECT product_id, (row_number() OVER history)::INTEGER AS version_no,
       product_name, category, subcategory, unit_cost, unit_price,
       valid_from, lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM versions
WINDOW history AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
