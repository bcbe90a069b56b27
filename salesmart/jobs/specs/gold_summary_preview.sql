SELECT * FROM ${preview_of(daily_sales_summary, transaction_date, daily_revenue, transaction_date)}
UNION ALL ${preview_of(monthly_revenue_summary, year_month, monthly_revenue, year_month)}
UNION ALL ${preview_of(top_selling_products, product_id, total_revenue, total_revenue DESC)}
UNION ALL ${preview_of(customer_behavior_summary, customer_id, total_spent, total_spent DESC)}
UNION ALL ${preview_of(store_sales_summary, store_id, total_sales, total_sales DESC)}
