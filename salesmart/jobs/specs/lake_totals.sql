SELECT 'gold' AS layer, table_name, row_count, revenue FROM ${gold_build}
UNION ALL SELECT 'silver', 'transactions', count(*), coalesce(${revenue}, 0)::DOUBLE FROM ${silver_transactions}
UNION ALL SELECT 'silver', 'products', count(*), NULL FROM ${silver_products}
UNION ALL SELECT 'silver', 'customers', count(*), NULL FROM ${silver_customers}
UNION ALL SELECT 'silver', 'stores', count(*), NULL FROM ${silver_stores}
UNION ALL SELECT 'bronze', 'transactions', count(*), NULL FROM raw_transactions
UNION ALL SELECT 'bronze', 'products', count(*), NULL FROM raw_products
UNION ALL SELECT 'bronze', 'customers', count(*), NULL FROM raw_customers
UNION ALL SELECT 'bronze', 'stores', count(*), NULL FROM raw_stores
