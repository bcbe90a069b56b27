SELECT year_month, monthly_revenue, transaction_date AS best_day, daily_revenue AS best_day_revenue
FROM ${monthly_revenue_summary}
JOIN ${daily_sales_summary} ON year_month = strftime(transaction_date, '%Y-%m')
QUALIFY row_number() OVER (PARTITION BY year_month ORDER BY daily_revenue DESC, transaction_date) = 1
ORDER BY year_month
