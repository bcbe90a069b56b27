${cells_of(raw_transactions)}
UNION ALL ${cells_of(raw_products)}
UNION ALL ${cells_of(raw_customers)}
UNION ALL ${cells_of(raw_stores)}
