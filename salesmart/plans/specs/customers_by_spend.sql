SELECT * FROM ${customer_behavior_summary} ORDER BY total_spent DESC, customer_id
