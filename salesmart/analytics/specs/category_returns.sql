WITH turned AS (
    SELECT * REPLACE (-quantity AS quantity, -total_amount AS total_amount)
    FROM ${chosen_sale_copies}
    WHERE quantity < 0
),
movements AS (
    SELECT year_month, product_id, quantity AS sold, 0 AS returned, ${exact(total_amount)} AS earned, 0 AS paid_back
    FROM ${silver_transactions}
    UNION ALL
    SELECT year_month, product_id, 0, quantity, 0, ${exact(total_amount)} FROM ${conformed_transactions(turned)}
)
SELECT year_month, category, sum(sold)::BIGINT AS units_sold, sum(returned)::BIGINT AS units_returned,
       ${rounded_ratio(100 * units_returned, units_sold)} AS return_rate_pct,
       sum(earned)::DOUBLE AS revenue, sum(paid_back)::DOUBLE AS refunded,
       sum(earned - paid_back)::DOUBLE AS net_revenue
FROM movements LEFT JOIN ${silver_products} USING (product_id)
GROUP BY year_month, category
