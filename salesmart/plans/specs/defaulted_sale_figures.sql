SELECT transaction_id, quantity, unit_price, discount_pct, total_amount
FROM ${with_sale_defaults(raw_transactions)}
