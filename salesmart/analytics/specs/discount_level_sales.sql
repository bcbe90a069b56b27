WITH levels AS (
    SELECT category, round(100 * ${as_written(discount_pct)})::BIGINT AS discount_percent,
           count(*) AS orders_count, sum(quantity)::BIGINT AS units_sold,
           round(sum(quantity * ${as_written(unit_price)}), 2) AS gross, ${revenue} AS net
    FROM ${sales_enriched}
    GROUP BY ALL
)
SELECT * EXCLUDE (gross, net),
       gross::DOUBLE AS gross_amount, net::DOUBLE AS revenue, (gross - net)::DOUBLE AS given_away
FROM levels
