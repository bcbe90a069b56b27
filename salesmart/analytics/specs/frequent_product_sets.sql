WITH RECURSIVE items AS MATERIALIZED ${basket_items},
held AS (
    SELECT basket, [product_id] AS products FROM items
    UNION ALL
    SELECT basket, list_append(products, product_id)
    FROM held JOIN items USING (basket)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= 5
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INTEGER AS set_size,
       count(*) AS basket_count, count(*) / (SELECT max(basket) FROM items) AS support
FROM held
WHERE len(products) > 1
GROUP BY products
