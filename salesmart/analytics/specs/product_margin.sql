WITH products AS (
    SELECT product_id, category, sum(quantity)::BIGINT AS units_sold, sum(paid) AS earned, sum(cost) AS spent,
           sum((paid < cost)::INTEGER)::BIGINT AS below_cost_orders
    FROM (SELECT *, ${exact(total_amount)} AS paid, quantity * ${exact(unit_cost)} AS cost FROM ${sales_enriched})
    GROUP BY ALL
)
SELECT product_id, category, units_sold, earned::DOUBLE AS revenue, spent::DOUBLE AS cost_of_goods,
       (earned - spent)::DOUBLE AS margin, ${rounded_ratio(100 * (earned - spent), earned)} AS margin_pct,
       below_cost_orders
FROM products
