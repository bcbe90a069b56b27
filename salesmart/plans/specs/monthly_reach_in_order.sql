SELECT * FROM ${monthly_reach} ORDER BY year_month
