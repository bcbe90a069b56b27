WITH placed AS (
    SELECT *, row_number() OVER best_first AS place, sum(own) OVER best_first AS so_far, sum(own) OVER () AS total
    FROM (SELECT product_id, ${revenue} AS own FROM ${silver_transactions} GROUP BY ALL)
    WINDOW best_first AS (ORDER BY own DESC, product_id)
)
SELECT product_id, place, own::DOUBLE AS revenue, so_far::DOUBLE AS cumulative_revenue,
       CASE WHEN so_far - own < 0.80 * total THEN 'A' WHEN so_far - own < 0.95 * total THEN 'B' ELSE 'C'
       END AS abc_class
FROM placed
