WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', transaction_date) AS first_day,
           first_day = min(first_day) OVER (PARTITION BY customer_id) AS is_new
    FROM ${silver_transactions}
),
carried AS (SELECT customer_id, first_day + INTERVAL 1 MONTH AS first_day, true AS was_active FROM active),
calendar AS (SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day FROM active)
SELECT strftime(first_day, '%Y-%m') AS year_month,
       count(is_new) AS active_customers,
       count(*) FILTER (is_new) AS new_customers,
       count(is_new) FILTER (was_active) AS retained_customers,
       count(*) FILTER (NOT is_new AND was_active IS NULL) AS returning_customers,
       count(*) FILTER (was_active AND is_new IS NULL) AS lapsed_customers
FROM calendar
LEFT JOIN (SELECT * FROM active FULL JOIN carried USING (customer_id, first_day)) USING (first_day)
GROUP BY ALL
