SELECT * FROM ${daily_sales_summary} ORDER BY transaction_date
