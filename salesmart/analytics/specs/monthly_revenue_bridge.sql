WITH months AS (
    SELECT product_id, year_month, dense_rank() OVER (ORDER BY year_month) AS number,
           sum(quantity) AS units, ${revenue} AS amount
    FROM ${silver_transactions}
    GROUP BY product_id, year_month
),
compared AS (
    SELECT number, later.year_month, later.amount AS later, earlier.amount AS earlier,
           ${rounded_ratio(earlier.amount * later.units::INTEGER, earlier.units)}::DECIMAL(24, 2) AS at_old_price
    FROM months AS later
    FULL JOIN (SELECT * REPLACE (number + 1 AS number) FROM months) AS earlier USING (product_id, number)
)
SELECT max(year_month) AS year_month, count(later) AS products_sold,
       coalesce(sum(earlier), 0)::DOUBLE AS previous_revenue,
       coalesce(sum(at_old_price - earlier), 0)::DOUBLE AS volume_effect,
       coalesce(sum(later - at_old_price), 0)::DOUBLE AS price_effect,
       coalesce(sum(later) FILTER (earlier IS NULL), 0)::DOUBLE AS new_products_effect,
       coalesce(sum(-earlier) FILTER (later IS NULL), 0)::DOUBLE AS dropped_products_effect,
       sum(later)::DOUBLE AS revenue
FROM compared
GROUP BY number
HAVING products_sold > 0
