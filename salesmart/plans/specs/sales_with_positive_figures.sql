SELECT * FROM raw_transactions WHERE coalesce(quantity, 1) > 0 AND ${finite(unit_price)} > 0
