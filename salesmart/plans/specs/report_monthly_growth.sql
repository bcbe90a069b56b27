SELECT * FROM ${monthly_revenue_summary} ORDER BY year_month
