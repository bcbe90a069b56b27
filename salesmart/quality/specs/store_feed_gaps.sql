WITH days AS (
    SELECT store_id, transaction_date AS sold_on, count(*) AS orders FROM ${silver_transactions} GROUP BY ALL
),
stores AS (SELECT store_id, min(sold_on) AS opened, max(max(sold_on)) OVER () AS latest FROM days GROUP BY store_id),
silent AS (
    SELECT *, sold_on - (row_number() OVER (PARTITION BY store_id ORDER BY sold_on))::INTEGER AS run
    FROM (SELECT *, unnest(generate_series(opened, latest, INTERVAL 1 DAY))::DATE AS sold_on FROM stores)
    ANTI JOIN days USING (store_id, sold_on)
),
gaps AS (
    SELECT store_id, min(sold_on) AS gap_start, max(sold_on) AS gap_end, count(*)::INTEGER AS silent_days, latest
    FROM silent
    GROUP BY store_id, run, latest
)
SELECT store_id, gap_start, gap_end, silent_days, (silent_days * sum(orders) // 56)::BIGINT AS expected_orders,
       gap_end = latest AS is_ongoing
FROM gaps
JOIN days USING (store_id)
WHERE gap_start - sold_on BETWEEN 1 AND 56
GROUP BY store_id, gap_start, gap_end, silent_days, latest
HAVING count(*) > 28 AND expected_orders >= 20
