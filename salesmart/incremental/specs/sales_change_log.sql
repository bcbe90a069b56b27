WITH sides AS (
    SELECT 'old' AS side, * FROM ${silver_transactions}
    UNION ALL SELECT 'new', * EXCLUDE received_at FROM ${transactions_upsert}
),
compared AS (
    SELECT transaction_id,
           CASE WHEN count(*) = 2 THEN 'update' WHEN min(side) = 'new' THEN 'insert' ELSE 'delete' END AS change_type,
           nullif(${varied_sale_columns}, '') AS changed_columns,
           min(total_amount) FILTER (side = 'old') AS old_total,
           min(total_amount) FILTER (side = 'new') AS new_total,
           sum(if(side = 'new', 1, -1) * ${exact(total_amount)})::DOUBLE AS revenue_change
    FROM sides
    GROUP BY transaction_id
)
SELECT * FROM compared WHERE change_type <> 'update' OR changed_columns IS NOT NULL
