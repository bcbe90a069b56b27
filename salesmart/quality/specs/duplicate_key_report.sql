WITH keys(table_name, record_id, copies, versions, differing_columns) AS (
    SELECT 'raw_transactions', transaction_id, count(*), count(DISTINCT copy), ${varied_sale_columns}
    FROM raw_transactions AS copy
    GROUP BY transaction_id
    UNION ALL
    SELECT 'raw_products', product_id, count(*), count(DISTINCT copy),
           concat_ws(',', ${name_if_varied(product_name)}, ${name_if_varied(category)},
                     ${name_if_varied(subcategory)}, ${name_if_varied(unit_cost)}, ${name_if_varied(unit_price)})
    FROM raw_products AS copy
    GROUP BY product_id
    UNION ALL
    SELECT 'raw_customers', customer_id, count(*), count(DISTINCT copy),
           concat_ws(',', ${name_if_varied(first_name)}, ${name_if_varied(last_name)}, ${name_if_varied(gender)},
                     ${name_if_varied(age)}, ${name_if_varied(city)}, ${name_if_varied(state)},
                     ${name_if_varied(signup_date)})
    FROM raw_customers AS copy
    GROUP BY customer_id
    UNION ALL
    SELECT 'raw_stores', store_id, count(*), count(DISTINCT copy),
           concat_ws(',', ${name_if_varied(store_name)}, ${name_if_varied(store_type)}, ${name_if_varied(city)},
                     ${name_if_varied(state)}, ${name_if_varied(region)}, ${name_if_varied(open_date)})
    FROM raw_stores AS copy
    GROUP BY store_id
)
SELECT * FROM keys WHERE record_id IS NOT NULL AND copies > 1
