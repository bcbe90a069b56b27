CAST(CASE WHEN total_amount > 0 THEN round(${as_written(total_amount)}, 2) ELSE ${amount_due} END AS DOUBLE)
