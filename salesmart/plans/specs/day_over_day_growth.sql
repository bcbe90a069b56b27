SELECT transaction_date, revenue, previous_revenue, ${rounded_ratio(100 * (today - earlier), earlier)} AS growth_pct
FROM (SELECT *, ${exact(revenue)} AS today, ${exact(previous_revenue)} AS earlier FROM ${day_over_day_revenue})
