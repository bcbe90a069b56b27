SELECT * FROM ${store_month_revenue} ORDER BY year_month, revenue DESC, store_id
