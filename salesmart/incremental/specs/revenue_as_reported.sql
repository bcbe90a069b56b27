-- Every report is replayed from the updates received by then.
WITH updates AS (SELECT *, (received_at AT TIME ZONE 'UTC')::DATE AS received_on FROM transaction_updates),
reports AS (SELECT received_on AS report_date FROM updates UNION SELECT min(received_on) - 1 FROM updates),
newest AS (
    SELECT * FROM updates JOIN reports ON received_on <= report_date
    QUALIFY received_at = max(received_at) OVER (PARTITION BY report_date, transaction_id)
),
winners AS (SELECT unnest(min(copy)) FROM newest AS copy GROUP BY report_date, transaction_id),
known AS (
    SELECT report_date, year_month, total_amount
    FROM (FROM ${silver_transactions}, reports) ANTI JOIN winners USING (report_date, transaction_id)
    UNION ALL SELECT report_date, year_month, total_amount FROM ${conformed_transactions(winners)}
),
totals AS (SELECT report_date, year_month, count(*) AS orders, ${revenue} AS amount FROM known GROUP BY ALL),
months AS (SELECT year_month, min(report_date) AS first_listed FROM totals GROUP BY year_month)
SELECT report_date, year_month, coalesce(orders, 0) AS orders_count, coalesce(amount, 0)::DOUBLE AS revenue,
       CASE WHEN report_date > (SELECT min(report_date) FROM reports)
            THEN coalesce(amount, 0) - coalesce(lag(amount) OVER (PARTITION BY year_month ORDER BY report_date), 0)
       END::DOUBLE AS revenue_change
FROM months JOIN reports ON report_date >= first_listed LEFT JOIN totals USING (report_date, year_month)
