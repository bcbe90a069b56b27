round(quantity * ${as_written(unit_price)} * (1 - ${as_written(discount_pct)}), 2)
