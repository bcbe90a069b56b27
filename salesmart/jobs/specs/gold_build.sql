SELECT * FROM ${gold_totals(sales_enriched, total_amount, 27)}
UNION ALL ${gold_totals(daily_sales_summary, daily_revenue, 6)}
UNION ALL ${gold_totals(monthly_revenue_summary, monthly_revenue, 4)}
UNION ALL ${gold_totals(top_selling_products, total_revenue, 7)}
UNION ALL ${gold_totals(customer_behavior_summary, total_spent, 9)}
UNION ALL ${gold_totals(store_sales_summary, total_sales, 11)}
