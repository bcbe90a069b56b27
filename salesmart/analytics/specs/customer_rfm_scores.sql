WITH buyers AS (
    SELECT customer_id, (max(last_purchase_date) OVER () - last_purchase_date)::INTEGER AS recency_days,
           orders_count, total_spent
    FROM ${customer_behavior_summary}
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM buyers
