SELECT * FROM ${customer_behavior_summary}
