WITH points AS (
    SELECT category, product_id, ln(quantity) AS y, ln(unit_price * (1 - discount_pct)) AS x,
           ${as_written(unit_price)} * (1 - ${as_written(discount_pct)}) AS net_price
    FROM ${sales_enriched}
    WHERE discount_pct < 1
),
centred AS (
    SELECT *, x - avg(x) OVER product AS dx, y - avg(y) OVER product AS dy,
           net_price > min(net_price) OVER product AS price_changed
    FROM points
    WINDOW product AS (PARTITION BY product_id)
)
SELECT category, count(*) AS orders_count, count(DISTINCT product_id) AS product_count,
       CASE WHEN bool_or(price_changed) THEN sum(dx * dy) / sum(dx * dx) END AS elasticity
FROM centred
GROUP BY category
