WITH sales AS (
    SELECT *, min(transaction_date) OVER (PARTITION BY customer_id) AS first_day,
           strftime(first_day, '%Y-%m') AS cohort_month
    FROM ${silver_transactions}
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL)
SELECT cohort_month, date_diff('month', first_day, transaction_date)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, ${revenue}::DOUBLE AS revenue,
       ${rounded_ratio(100 * active_customers, cohort_size)} AS retention_pct
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
