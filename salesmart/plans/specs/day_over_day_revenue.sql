SELECT transaction_date, daily_revenue AS revenue, lag(revenue) OVER (ORDER BY transaction_date) AS previous_revenue
FROM ${daily_sales_summary}
