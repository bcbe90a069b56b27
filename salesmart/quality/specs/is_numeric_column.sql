column_name IN ('quantity', 'age', 'unit_cost', 'unit_price', 'discount_pct', 'total_amount')
