SELECT round(avg(age))::INTEGER AS mean_age FROM raw_customers
